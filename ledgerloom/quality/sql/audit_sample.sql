SELECT transaction_id, as_key(transaction_id) AS transaction_sk,
    coalesce(dq_flag, 'CLEAN') AS dq_flag, account_id, amount,
    count(*) OVER (PARTITION BY dq_flag) AS stratum_rows,
    stratum_rows / ceil(stratum_rows / 100) AS sample_weight
FROM silver_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dq_flag ORDER BY transaction_sk, transaction_id)
    <= ceil(stratum_rows / 100)
