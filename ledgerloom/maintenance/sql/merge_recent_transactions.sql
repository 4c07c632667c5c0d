WITH history AS (
    SELECT *
    FROM typed_transactions
    WHERE account_id IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, transaction_id ORDER BY seq_no) = 1
),
filled AS (
    SELECT *, 'BATCH' AS origin
    FROM history
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp DESC NULLS LAST, transaction_id DESC
    ) <= 50
),
incoming AS (
    SELECT *, 'STREAM' AS origin
    FROM typed_events
    WHERE account_id IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, transaction_id ORDER BY seq_no) = 1
)
SELECT account_id,
    row_number() OVER (
        PARTITION BY account_id ORDER BY transaction_timestamp DESC NULLS LAST, transaction_id DESC
    )::INTEGER AS recency,
    transaction_id, transaction_timestamp, transaction_type, merchant_category,
    merchant_subcategory, amount, origin
FROM (
    SELECT * FROM filled ANTI JOIN incoming USING (account_id, transaction_id)
    UNION ALL BY NAME
    SELECT * FROM incoming
)
QUALIFY recency <= 50
