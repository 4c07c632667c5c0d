SELECT *, coalesce(
    rule_kind IN ('required', 'decimal', 'date', 'time', 'domain', 'reference')
    AND field_name IN (
        'transaction_id', 'account_id', 'transaction_date', 'transaction_time', 'transaction_type',
        'merchant_category', 'amount', 'currency', 'channel'
    )
    AND dq_flag IS NOT NULL
    AND (rule_kind != 'domain' OR list_count(allowed) > 0),
    false
) AS usable
FROM dq_rules
