-- The details with their instants as UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM flight_details
