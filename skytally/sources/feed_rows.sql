-- The feed with its instants as UTC times, and the snapshot that each row falls in.
SELECT *, CAST(observed_at AS DATE) AS date, CAST(hour(observed_at) AS INTEGER) AS hour
FROM (
    SELECT * REPLACE (
        make_timestamp(epoch_us(observed_at)) AS observed_at,
        make_timestamp(epoch_us(received_at)) AS received_at
    )
    FROM flight_feed
)
