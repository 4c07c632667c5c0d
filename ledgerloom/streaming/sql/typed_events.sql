-- Every row of the live feed, typed and flat. copy_no 1 marks a first copy.
SELECT e.* EXCLUDE (amount, transaction_date, currency), unnest(location), unnest(metadata),
    e.amount AS amount_raw, e.transaction_date AS date_raw, e.currency AS currency_raw,
    as_money(e.amount) AS amount,
    as_date(e.transaction_date) AS transaction_date,
    as_date(e.transaction_date) + as_time(transaction_time) AS transaction_timestamp,
    'ZAR' AS currency,
    coalesce(CASE transaction_type
        WHEN 'CREDIT' THEN as_money(e.amount) WHEN 'DEBIT' THEN -as_money(e.amount)
    END, 0)::DECIMAL(18, 2) AS signed_amount,
    row_number() OVER (
        PARTITION BY transaction_id, if(transaction_id IS NULL, seq_no, 0) ORDER BY seq_no
    ) AS copy_no
FROM stream_events e
