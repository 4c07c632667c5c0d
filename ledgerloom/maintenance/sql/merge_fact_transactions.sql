WITH incoming AS (
    SELECT as_key(transaction_id) AS transaction_sk, transaction_id, account_sk, customer_sk,
        transaction_date, transaction_timestamp, transaction_type, merchant_category,
        merchant_subcategory, amount, currency, channel, e.province, dq_flag
    FROM flagged_copies e
    JOIN dim_accounts USING (account_id)
    JOIN dim_customers USING (customer_id)
    WHERE live AND transaction_id IS NOT NULL
)
SELECT i.*, if(f.transaction_id IS NULL, 'INSERTED', 'UPDATED') AS merge_action
FROM incoming i
LEFT JOIN fact_transactions f ON f.transaction_id = i.transaction_id
UNION ALL
SELECT *, 'KEPT' FROM fact_transactions ANTI JOIN incoming USING (transaction_id)
