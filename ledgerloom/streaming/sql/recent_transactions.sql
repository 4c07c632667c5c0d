WITH counted AS (
    SELECT *
    FROM typed_events
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, transaction_id, if(transaction_id IS NULL, seq_no, 0)
        ORDER BY seq_no
    ) = 1
)
SELECT account_id,
    row_number() OVER (
        PARTITION BY account_id
        ORDER BY transaction_timestamp DESC NULLS LAST, transaction_id DESC NULLS LAST, seq_no DESC
    )::INTEGER AS recency,
    transaction_id, date_raw AS transaction_date, transaction_time, transaction_timestamp,
    transaction_type, merchant_category, merchant_subcategory, amount, currency, channel, province
FROM counted
QUALIFY recency <= 50
