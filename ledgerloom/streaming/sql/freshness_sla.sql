SELECT date_trunc('hour', landed_at) AS landed_hour, channel, count(*) AS event_count,
    count(delay) AS timed_count, count(*) FILTER (delay BETWEEN -300 AND 300) AS on_time_count,
    on_time_count / nullif(timed_count, 0) AS on_time_share, max(delay) AS max_lag_seconds,
    (list(delay ORDER BY delay) FILTER (delay IS NOT NULL))[(95 * count(delay) + 99) // 100]
        AS p95_lag_seconds
FROM (
    SELECT *, date_diff('second', transaction_timestamp, date_trunc('second', landed_at)) AS delay
    FROM first_events
)
GROUP BY 1, 2
