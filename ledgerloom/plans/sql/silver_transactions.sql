SELECT seq_no, transaction_id, account_id, transaction_date, transaction_time,
    transaction_timestamp, transaction_type, merchant_category, amount, currency, currency_raw,
    channel, province, city, coordinates, device_id, session_id, retry_flag, dq_flag
FROM flagged_copies
WHERE NOT live
