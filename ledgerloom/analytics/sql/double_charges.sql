SELECT seq_no, transaction_id, account_id, amount, transaction_timestamp, retry_flag,
    lag(seq_no) OVER alike AS previous_seq_no,
    date_diff('second', lag(transaction_timestamp) OVER alike, transaction_timestamp) AS gap_seconds
FROM first_transactions
WHERE transaction_type = 'DEBIT' AND account_id IS NOT NULL AND amount IS NOT NULL
    AND transaction_timestamp IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, amount, channel, merchant_category
    ORDER BY transaction_timestamp, seq_no
)
QUALIFY gap_seconds <= 60
