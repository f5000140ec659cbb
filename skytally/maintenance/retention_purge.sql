SELECT * FROM {{ retention_window }}
