-- The first copies of both feeds under the strict default rules.
SELECT *,
    CASE
        WHEN transaction_id IS NULL OR account_id IS NULL OR date_raw IS NULL OR amount_raw IS NULL
            OR transaction_type IS NULL OR currency_raw IS NULL OR channel IS NULL
            THEN 'NULL_REQUIRED'
        WHEN amount IS NULL OR transaction_timestamp IS NULL
            OR transaction_type NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL')
            OR channel NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL')
            THEN 'TYPE_MISMATCH'
        WHEN currency_raw != 'ZAR' THEN 'CURRENCY_VARIANT'
        WHEN NOT EXISTS (SELECT 1 FROM raw_accounts a WHERE a.account_id = t.account_id)
            THEN 'ORPHANED_ACCOUNT'
    END AS dq_flag
FROM (
    SELECT *, false AS live FROM first_transactions
    UNION ALL BY NAME
    SELECT *, true AS live FROM first_events
) t
