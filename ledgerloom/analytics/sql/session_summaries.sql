SELECT account_id, session_id, count(*) AS transaction_count,
    count(*) FILTER (retry_flag) AS retry_count, sum(signed_amount) AS net_amount,
    min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds,
    first(transaction_type ORDER BY transaction_timestamp, seq_no)
        FILTER (transaction_timestamp IS NOT NULL) AS first_type,
    last(transaction_type ORDER BY transaction_timestamp, seq_no)
        FILTER (transaction_timestamp IS NOT NULL) AS last_type
FROM first_transactions
WHERE account_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY account_id, session_id
