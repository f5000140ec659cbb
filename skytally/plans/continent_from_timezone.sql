SELECT lookup_id, iata, timezone_name,
       CASE WHEN timezone_name NOT IN ('', 'N/A') THEN split_part(timezone_name, '/', 1) END
           AS continent
FROM airport_lookups
