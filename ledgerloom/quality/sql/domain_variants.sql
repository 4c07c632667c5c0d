WITH checked AS (
    SELECT 'transaction_type' AS field_name, transaction_type AS raw_value, transaction_date,
        ['DEBIT', 'CREDIT', 'FEE', 'REVERSAL'] AS allowed
    FROM first_transactions
    UNION ALL
    SELECT 'channel', channel, transaction_date, ['POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL']
    FROM first_transactions
    UNION ALL
    SELECT 'currency', currency_raw, transaction_date, ['ZAR'] FROM first_transactions
),
variants AS (
    SELECT *, translate(
        trim(raw_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS tidied
    FROM checked
    WHERE NOT list_contains(allowed, raw_value)
)
SELECT field_name, raw_value, count(*) AS transaction_count,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    min(tidied) FILTER (list_contains(allowed, tidied)) AS repaired_value
FROM variants
GROUP BY field_name, raw_value
