-- The facts of the batch run and of the daily deliveries, with the load that brought each.
SELECT 1 AS load_no, * FROM fact_transactions
UNION ALL
SELECT load_no, as_key(transaction_id), transaction_id, as_key(account_id), as_key(customer_id),
    transaction_date, transaction_timestamp, transaction_type, merchant_category,
    merchant_subcategory, amount, currency, channel, province,
    CASE
        WHEN transaction_id IS NULL OR date_raw IS NULL OR amount_raw IS NULL
            OR transaction_type IS NULL OR currency_raw IS NULL OR channel IS NULL
            THEN 'NULL_REQUIRED'
        WHEN amount IS NULL OR transaction_timestamp IS NULL
            OR transaction_type NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL')
            OR channel NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL')
            THEN 'TYPE_MISMATCH'
        WHEN currency_raw != 'ZAR' THEN 'CURRENCY_VARIANT'
    END
FROM delivered_transactions
JOIN loads USING (delivery_no)
JOIN accounts_after_load USING (load_no, account_id)
JOIN customers_after_load USING (load_no, customer_id)
