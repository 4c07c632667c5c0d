WITH months AS (
    SELECT account_id, coalesce(current_balance, 0) AS balance,
        unnest(generate_series(DATE '2025-10-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM dim_accounts
),
dated AS (SELECT *, date_trunc('month', transaction_date)::DATE AS booked FROM first_transactions)
SELECT account_id, month_start, count(*) FILTER (booked = month_start) AS transaction_count,
    balance - coalesce(sum(signed_amount) FILTER (booked >= month_start), 0) AS opening_balance,
    coalesce(sum(amount) FILTER (booked = month_start AND transaction_type = 'CREDIT'), 0) AS credits,
    coalesce(sum(amount) FILTER (booked = month_start AND transaction_type = 'DEBIT'), 0) AS debits,
    coalesce(sum(amount) FILTER (booked = month_start AND transaction_type = 'FEE'), 0) AS fees,
    balance - coalesce(sum(signed_amount) FILTER (booked > month_start), 0) AS closing_balance
FROM months
LEFT JOIN dated USING (account_id)
GROUP BY account_id, month_start, balance
