SELECT account_id, current_balance, last_transaction_timestamp, count(recency) AS recent_rows,
    as_total(amount) AS recent_amount,
    min(transaction_id) FILTER (recency = 1) AS newest_transaction_id
FROM current_balances
LEFT JOIN recent_transactions USING (account_id)
GROUP BY account_id, current_balance, last_transaction_timestamp
