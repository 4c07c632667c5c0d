SELECT transaction_date, count(*) AS fact_rows, count(DISTINCT customer_id) AS customer_count,
    as_total(amount) AS total_amount, restated
FROM (
    SELECT transaction_date, customer_id, amount, false AS restated
    FROM owned_transactions
    WHERE strftime(transaction_date, '%Y-%m') IS DISTINCT FROM '2026-03'
    UNION ALL
    SELECT transaction_date, customer_id, amount, true
    FROM first_transactions
    JOIN upsert_dim_accounts USING (account_id)
    JOIN dim_customers USING (customer_id)
    WHERE strftime(transaction_date, '%Y-%m') = '2026-03'
)
GROUP BY transaction_date, restated
