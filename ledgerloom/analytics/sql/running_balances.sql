SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY transaction_timestamp, seq_no) AS line_no,
    transaction_id, transaction_timestamp, signed_amount,
    coalesce(current_balance, 0) - coalesce(sum(signed_amount) OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp, seq_no
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 0) AS balance_after
FROM first_transactions
JOIN dim_accounts USING (account_id)
WHERE transaction_timestamp IS NOT NULL
