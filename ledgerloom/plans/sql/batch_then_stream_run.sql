SELECT b.account_id, a.customer_id, a.current_balance AS opening_balance,
    (SELECT count(*) FROM owned_transactions t WHERE t.account_id = b.account_id) AS fact_rows,
    b.current_balance, b.last_transaction_timestamp,
    (SELECT count(*) FROM recent_transactions r WHERE r.account_id = b.account_id) AS recent_rows
FROM current_balances b
LEFT JOIN dim_accounts a ON a.account_id = b.account_id
