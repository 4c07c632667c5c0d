SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_position,
    max(landed_at) AS landed_at, count(*) AS event_rows,
    count(DISTINCT transaction_id) AS distinct_transactions,
    count(DISTINCT account_id) AS distinct_accounts,
    min(transaction_timestamp) AS first_event_time, max(transaction_timestamp) AS last_event_time
FROM typed_events
GROUP BY file_name
