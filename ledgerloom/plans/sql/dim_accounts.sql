SELECT as_key(account_id) AS account_sk, account_id, customer_ref AS customer_id,
    * EXCLUDE (seq_no, account_id, customer_ref)
FROM silver_accounts
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq_no) = 1
