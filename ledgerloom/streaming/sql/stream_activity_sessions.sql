WITH paused AS (
    SELECT *, date_diff('second', lag(transaction_timestamp) OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp
    ), transaction_timestamp) AS pause
    FROM first_events
    WHERE account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp
    ) AS spell
    FROM paused
)
SELECT account_id, min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at,
    count(*) AS event_count, sum(signed_amount) AS net_amount
FROM numbered
GROUP BY account_id, spell
