SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {{ configured_projection }}
