-- The new transactions of every daily delivery, typed.
SELECT delivery_no, seq_no, transaction_id, account_id, transaction_type, merchant_category,
    merchant_subcategory, channel, location.province, 'ZAR' AS currency,
    d.amount AS amount_raw, d.transaction_date AS date_raw, d.currency AS currency_raw,
    as_money(d.amount) AS amount,
    as_date(d.transaction_date) AS transaction_date,
    as_date(d.transaction_date) + as_time(transaction_time) AS transaction_timestamp
FROM daily_transactions d
ANTI JOIN raw_transactions USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, if(transaction_id IS NULL, [delivery_no, seq_no], NULL)
    ORDER BY delivery_no, seq_no
) = 1
