SELECT segment,
    row_number() OVER (PARTITION BY segment ORDER BY sum(amount) DESC, merchant_subcategory)::INTEGER
        AS spend_rank,
    merchant_subcategory, sum(amount) AS spend, count(*) AS event_count,
    count(DISTINCT customer_id) AS customer_count
FROM first_events
JOIN dim_accounts USING (account_id)
JOIN dim_customers USING (customer_id)
WHERE transaction_type = 'DEBIT' AND amount IS NOT NULL AND merchant_subcategory IS NOT NULL
GROUP BY segment, merchant_subcategory
QUALIFY spend_rank <= 5
