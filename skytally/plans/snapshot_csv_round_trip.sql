SELECT nullif(regexp_replace(
           COLUMNS(* EXCLUDE (date, hour)), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
       ), ''),
       date, hour
FROM flight
