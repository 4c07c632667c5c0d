SELECT account_id, customer_id, last_movement_date,
    (DATE '2026-04-01' - last_movement_date)::INTEGER AS idle_days,
    last_activity_date, current_balance
FROM dim_accounts a,
LATERAL (
    SELECT max(transaction_date) AS last_movement_date
    FROM first_transactions t
    WHERE t.account_id = a.account_id AND transaction_type IN ('DEBIT', 'CREDIT')
        AND transaction_date < DATE '2026-04-01'
)
WHERE account_status = 'ACTIVE'
    AND (open_date >= DATE '2026-01-01') IS NOT TRUE
    AND (last_movement_date >= DATE '2026-01-01') IS NOT TRUE
