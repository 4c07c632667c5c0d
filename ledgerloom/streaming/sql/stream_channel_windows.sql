SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end, channel,
    count(*) AS event_count, count(*) FILTER (retry_flag) AS retry_count,
    coalesce(sum(amount) FILTER (transaction_type = 'DEBIT'), 0) AS debit_total,
    coalesce(sum(amount) FILTER (transaction_type = 'CREDIT'), 0) AS credit_total
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, transaction_timestamp)
        - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM first_events
    WHERE transaction_timestamp IS NOT NULL
)
GROUP BY window_start, channel
