WITH judged AS (
    SELECT 'raw_accounts' AS source_table, current_balance AS money,
        CASE
            WHEN account_id IS NULL THEN 'REJECTED'
            WHEN row_number() OVER (PARTITION BY account_id ORDER BY seq_no) = 1 THEN 'PUBLISHED'
            ELSE 'DUPLICATE'
        END AS verdict
    FROM silver_accounts
    UNION ALL
    SELECT 'raw_customers', NULL,
        CASE
            WHEN customer_id IS NULL THEN 'REJECTED'
            WHEN row_number() OVER (PARTITION BY customer_id ORDER BY seq_no) = 1 THEN 'PUBLISHED'
            ELSE 'DUPLICATE'
        END
    FROM raw_customers
    UNION ALL
    SELECT 'raw_transactions', amount,
        CASE
            WHEN copy_no > 1 THEN 'DUPLICATE'
            WHEN seq_no IN (SELECT seq_no FROM owned_transactions) THEN 'PUBLISHED'
            ELSE 'REJECTED'
        END
    FROM typed_transactions
),
cells AS (
    SELECT source_table, unnest(['PUBLISHED', 'DUPLICATE', 'REJECTED']) AS outcome
    FROM (SELECT unnest(['raw_accounts', 'raw_customers', 'raw_transactions']) AS source_table)
)
SELECT source_table, outcome, count(*) FILTER (verdict = outcome) AS row_count,
    if(source_table = 'raw_customers', NULL, coalesce(sum(money) FILTER (verdict = outcome), 0))
        AS total_amount,
    count(verdict) AS source_rows,
    if(source_table = 'raw_customers', NULL, as_total(money)) AS source_amount
FROM cells
LEFT JOIN judged USING (source_table)
GROUP BY source_table, outcome
