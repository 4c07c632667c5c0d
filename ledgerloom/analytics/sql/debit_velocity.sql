SELECT seq_no, transaction_id, account_id, transaction_timestamp,
    count(*) OVER recent AS recent_count, coalesce(sum(amount) OVER recent, 0) AS recent_amount
FROM first_transactions
WHERE transaction_type = 'DEBIT' AND account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
WINDOW recent AS (
    PARTITION BY account_id ORDER BY transaction_timestamp
    RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW
)
QUALIFY recent_count >= 5
