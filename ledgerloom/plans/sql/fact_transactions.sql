SELECT as_key(transaction_id) AS transaction_sk, transaction_id, account_sk, customer_sk,
    transaction_date, transaction_timestamp, transaction_type, merchant_category,
    NULL::VARCHAR AS merchant_subcategory, amount, currency, channel, t.province, dq_flag
FROM silver_transactions t
JOIN dim_accounts USING (account_id)
JOIN dim_customers USING (customer_id)
