SELECT seq_no, transaction_id, t.account_id, a.customer_id AS customer_ref, transaction_date, amount,
    CASE
        WHEN t.account_id IS NULL THEN 'NO_ACCOUNT_ID'
        WHEN a.account_id IS NULL THEN 'UNKNOWN_ACCOUNT'
        WHEN a.customer_id IS NULL THEN 'NO_CUSTOMER_REF'
        ELSE 'UNKNOWN_CUSTOMER'
    END AS reason
FROM first_transactions t
LEFT JOIN dim_accounts a ON a.account_id = t.account_id
LEFT JOIN dim_customers c ON c.customer_id = a.customer_id
WHERE c.customer_id IS NULL
