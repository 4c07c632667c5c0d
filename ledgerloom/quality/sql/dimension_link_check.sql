SELECT if(a.customer_id IS NULL, 'NO_CUSTOMER_REF', 'UNKNOWN_CUSTOMER') AS problem,
    a.account_id, a.customer_id,
    count(t.seq_no) AS lost_transactions, as_total(t.amount) AS lost_amount
FROM dim_accounts a
LEFT JOIN first_transactions t ON t.account_id = a.account_id
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = a.customer_id)
GROUP BY a.account_id, a.customer_id
UNION ALL
SELECT 'NO_ACCOUNTS', NULL, customer_id, 0, 0
FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM dim_accounts a WHERE a.customer_id = c.customer_id)
