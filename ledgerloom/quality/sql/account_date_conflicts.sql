SELECT account_id,
    CASE
        WHEN transaction_date >= DATE '2026-04-01' THEN 'AFTER_EXTRACT'
        WHEN transaction_date < open_date THEN 'BEFORE_OPENING'
        WHEN transaction_date > last_activity_date THEN 'AFTER_LAST_ACTIVITY'
    END AS problem,
    count(*) AS transaction_count, as_total(amount) AS total_amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM first_transactions
JOIN dim_accounts USING (account_id)
WHERE problem IS NOT NULL
GROUP BY account_id, problem
