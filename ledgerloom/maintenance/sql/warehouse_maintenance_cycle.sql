WITH owners AS (
    -- Each account's owner, if that customer exists: before the updates, and after each load.
    SELECT 0 AS load_no, account_id, customer_id
    FROM dim_accounts JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT load_no, account_id, customer_id
    FROM (
        SELECT l.load_no, account_id, customer_id
        FROM (
            SELECT 1 AS load_no, account_id, customer_id FROM upsert_dim_accounts
            UNION ALL
            SELECT load_no, account_id, customer_id FROM listed_accounts WHERE load_no > 1
        ) a
        JOIN loads l ON a.load_no <= l.load_no
        QUALIFY row_number() OVER (PARTITION BY l.load_no, account_id ORDER BY a.load_no DESC) = 1
    )
    JOIN customers_after_load USING (load_no, customer_id)
),
merged AS (
    SELECT *
    FROM first_events
    SEMI JOIN (SELECT * FROM owners WHERE load_no = 1) USING (account_id)
    WHERE transaction_id IS NOT NULL
),
versions AS (
    SELECT *, 1 AS load_no, 'STREAM' AS origin FROM merged
    UNION ALL BY NAME
    SELECT *, 0 AS load_no, 'BATCH' AS origin
    FROM first_transactions ANTI JOIN merged USING (transaction_id)
    UNION ALL BY NAME
    SELECT *, 'DAILY' AS origin
    FROM delivered_transactions JOIN loads USING (delivery_no) ANTI JOIN merged USING (transaction_id)
)
SELECT transaction_id, as_key(account_id) AS account_sk, as_key(customer_id) AS customer_sk,
    transaction_date, transaction_timestamp, transaction_type, merchant_subcategory, amount, origin
FROM (
    SELECT * REPLACE (
        if(strftime(transaction_date, '%Y-%m') = '2026-03', (SELECT max(load_no) FROM loads), load_no)
            AS load_no
    )
    FROM versions
)
JOIN owners USING (load_no, account_id)
