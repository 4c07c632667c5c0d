SELECT account_id, sum(signed_amount) AS current_balance,
    max(transaction_timestamp) AS last_transaction_timestamp
FROM first_events
WHERE account_id IS NOT NULL
GROUP BY account_id
