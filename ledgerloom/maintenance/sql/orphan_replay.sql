SELECT seq_no, transaction_id, o.account_id, amount, customer_sk IS NOT NULL AS released,
    if(released, a.account_sk, NULL) AS account_sk, customer_sk
FROM orphan_quarantine o
LEFT JOIN upsert_dim_accounts a ON a.account_id = o.account_id
LEFT JOIN dim_customers c ON c.customer_id = a.customer_id
