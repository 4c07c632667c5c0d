-- The batch run and the daily deliveries, numbered from 1.
SELECT delivery_no, row_number() OVER (ORDER BY delivery_no NULLS FIRST) AS load_no
FROM (
    SELECT NULL::BIGINT AS delivery_no
    UNION SELECT delivery_no FROM daily_transactions
    UNION SELECT delivery_no FROM daily_accounts
    UNION SELECT delivery_no FROM daily_customers
)
