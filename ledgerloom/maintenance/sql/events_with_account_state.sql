SELECT e.seq_no, transaction_id, e.account_id, transaction_timestamp,
    CASE WHEN v.account_id IS NULL THEN 'NONE' WHEN changed_at IS NULL THEN 'EXTRACT' ELSE 'UPDATE' END
        AS state_source,
    changed_at AS state_since, customer_id, account_status, credit_limit
FROM first_events e
LEFT JOIN account_versions v
    ON v.account_id = e.account_id
    AND coalesce(changed_at, '-infinity') <= coalesce(transaction_timestamp, '-infinity')
QUALIFY row_number() OVER (
    PARTITION BY e.seq_no ORDER BY changed_at DESC NULLS LAST, v.seq_no DESC
) = 1
