SELECT d.seq_no, d.transaction_id, d.account_id, d.amount_raw AS amount, k.seq_no AS kept_seq_no,
    'DUPLICATE_DEDUPED' AS dq_flag,
    concat_ws(
        ',',
        if(d.account_id IS DISTINCT FROM k.account_id, 'account_id', NULL),
        if(d.date_raw IS DISTINCT FROM k.date_raw, 'transaction_date', NULL),
        if(d.transaction_time IS DISTINCT FROM k.transaction_time, 'transaction_time', NULL),
        if(d.transaction_type IS DISTINCT FROM k.transaction_type, 'transaction_type', NULL),
        if(d.merchant_category IS DISTINCT FROM k.merchant_category, 'merchant_category', NULL),
        if(d.amount_raw IS DISTINCT FROM k.amount_raw, 'amount', NULL),
        if(d.currency_raw IS DISTINCT FROM k.currency_raw, 'currency', NULL),
        if(d.channel IS DISTINCT FROM k.channel, 'channel', NULL),
        if(d.location IS DISTINCT FROM k.location, 'location', NULL),
        if(d.metadata IS DISTINCT FROM k.metadata, 'metadata', NULL)
    ) AS differing_fields
FROM typed_transactions d
JOIN first_transactions k
    ON coalesce('id ' || k.transaction_id, 'no ' || k.seq_no)
    = coalesce('id ' || d.transaction_id, 'no ' || d.seq_no)
WHERE d.copy_no > 1
