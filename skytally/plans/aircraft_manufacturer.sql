SELECT DISTINCT aircraft_model, string_split(aircraft_model, ' ')[1] AS aircraft_manufacturer
FROM {{ sentinel_to_null }}
