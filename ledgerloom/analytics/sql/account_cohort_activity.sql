WITH months AS (
    SELECT account_id, date_trunc('month', open_date)::DATE AS cohort_month,
        unnest(generate_series(cohort_month, DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS observed
    FROM dim_accounts
    WHERE open_date BETWEEN DATE '2025-10-01' AND DATE '2026-03-31'
)
SELECT cohort_month, date_diff('month', cohort_month, observed)::INTEGER AS months_since,
    count(DISTINCT m.account_id) AS cohort_size, count(DISTINCT t.account_id) AS active_accounts,
    active_accounts / cohort_size AS active_share
FROM months m
LEFT JOIN first_transactions t
    ON t.account_id = m.account_id AND date_trunc('month', transaction_date) = observed
GROUP BY cohort_month, observed
