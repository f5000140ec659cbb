SELECT nullif(nullif(COLUMNS(* EXCLUDE (date, hour)), 'N/A'), ''), date, hour FROM flight
