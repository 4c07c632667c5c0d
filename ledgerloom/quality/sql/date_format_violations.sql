SELECT DISTINCT *,
    if(regexp_full_match(raw_value, '\d{4}-\d\d-\d\d'), 'IMPOSSIBLE_DATE', 'DATE_FORMAT') AS problem
FROM (
    SELECT 'raw_transactions' AS source_table, seq_no, 'transaction_date' AS field_name,
        transaction_id AS record_id, transaction_date AS raw_value
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_accounts', seq_no, 'open_date', account_id, open_date FROM raw_accounts
    UNION ALL
    SELECT 'raw_accounts', seq_no, 'last_activity_date', account_id, last_activity_date
    FROM raw_accounts
    UNION ALL
    SELECT 'raw_customers', seq_no, 'dob', customer_id, dob FROM raw_customers
)
WHERE raw_value IS NOT NULL AND as_date(raw_value) IS NULL
