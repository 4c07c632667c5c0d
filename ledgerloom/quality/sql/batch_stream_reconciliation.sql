SELECT if(b.seq_no IS NULL, s.transaction_date, b.transaction_date) AS transaction_date,
    CASE
        WHEN s.seq_no IS NULL THEN 'BATCH_ONLY'
        WHEN b.seq_no IS NULL THEN 'STREAM_ONLY'
        WHEN b.account_id IS DISTINCT FROM s.account_id
            OR b.transaction_type IS DISTINCT FROM s.transaction_type
            OR b.amount IS DISTINCT FROM s.amount
            OR b.transaction_timestamp IS DISTINCT FROM s.transaction_timestamp
            THEN 'DIFFERENT'
        ELSE 'SAME'
    END AS status,
    count(*) AS transaction_count,
    as_total(b.amount) AS batch_amount, as_total(s.amount) AS stream_amount
FROM first_transactions b
FULL JOIN first_events s ON s.transaction_id = b.transaction_id
WHERE coalesce(b.transaction_id, s.transaction_id) IS NOT NULL
GROUP BY 1, 2
