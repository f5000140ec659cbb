SELECT date, hour, count(*) AS listings,
       CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       count(*) FILTER (delay > 600) AS late,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_seconds,
       max(received_at) AS complete_at
FROM (
    SELECT feed_seq, date, hour, received_at,
           (epoch_us(received_at) - epoch_us(observed_at)) / 1e6 AS delay, count(*) AS copies
    FROM {{ feed_rows }}
    GROUP BY ALL
)
GROUP BY date, hour
