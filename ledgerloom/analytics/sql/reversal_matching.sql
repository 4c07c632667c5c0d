SELECT r.seq_no, r.transaction_id, r.account_id, r.amount,
    d.seq_no AS debit_seq_no, d.transaction_id AS debit_transaction_id,
    date_diff('second', d.transaction_timestamp, r.transaction_timestamp) AS gap_seconds
FROM first_transactions r
LEFT JOIN first_transactions d
    ON d.transaction_type = 'DEBIT' AND d.account_id = r.account_id AND d.amount = r.amount
    AND date_diff('second', d.transaction_timestamp, r.transaction_timestamp) BETWEEN 0 AND 2592000
WHERE r.transaction_type = 'REVERSAL'
QUALIFY row_number() OVER (PARTITION BY r.seq_no ORDER BY gap_seconds, d.seq_no DESC) = 1
