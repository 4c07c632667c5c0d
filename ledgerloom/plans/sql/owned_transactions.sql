-- The facts, with their natural keys.
SELECT t.*, customer_id
FROM first_transactions t
JOIN dim_accounts USING (account_id)
JOIN dim_customers USING (customer_id)
