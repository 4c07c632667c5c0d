SELECT province, age_band, count(DISTINCT customer_id) AS customer_count,
    count(account_id) AS account_count,
    count(*) FILTER (account_status = 'ACTIVE') AS active_accounts,
    as_total(current_balance) AS total_balance,
    avg(risk_score) FILTER (nth_account = 1) AS mean_risk_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id) AS nth_account
    FROM dim_customers
    LEFT JOIN dim_accounts USING (customer_id)
)
GROUP BY province, age_band
