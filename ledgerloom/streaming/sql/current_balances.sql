SELECT account_id, coalesce(min(a.current_balance), 0) + as_total(signed_amount) AS current_balance,
    max(transaction_timestamp) AS last_transaction_timestamp
FROM dim_accounts a
FULL JOIN first_events USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id
