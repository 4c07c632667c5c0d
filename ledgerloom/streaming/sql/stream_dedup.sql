SELECT seq_no, file_name, transaction_id, account_id, transaction_timestamp, transaction_type,
    merchant_category, merchant_subcategory, amount, currency, channel, province
FROM first_events
