SELECT 'bronze' AS layer, 'accounts' AS table_name, count(*) AS row_count,
    count(DISTINCT account_id) AS distinct_ids, NULL::DECIMAL(38, 2) AS total_amount
FROM raw_accounts
UNION ALL
SELECT 'bronze', 'customers', count(*), count(DISTINCT customer_id), NULL FROM raw_customers
UNION ALL
SELECT 'bronze', 'transactions', count(*), count(DISTINCT transaction_id), NULL
FROM raw_transactions
UNION ALL
SELECT 'silver', 'accounts', count(*), count(DISTINCT account_id), as_total(current_balance)
FROM silver_accounts
UNION ALL
SELECT 'silver', 'customers', count(*), count(DISTINCT customer_id), NULL FROM silver_customers
UNION ALL
SELECT 'silver', 'transactions', count(*), count(DISTINCT transaction_id), as_total(amount)
FROM silver_transactions
UNION ALL
SELECT 'gold', 'dim_accounts', count(*), count(DISTINCT account_id), as_total(current_balance)
FROM dim_accounts
UNION ALL
SELECT 'gold', 'dim_customers', count(*), count(DISTINCT customer_id), NULL FROM dim_customers
UNION ALL
SELECT 'gold', 'fact_transactions', count(*), count(DISTINCT transaction_id), as_total(amount)
FROM fact_transactions
