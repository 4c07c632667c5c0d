SELECT n.account_id, if(o.account_id IS NULL, 'ADDED', 'CHANGED') AS change_type,
    if(o.account_id IS NULL, NULL, concat_ws(
        ',',
        if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
        if(o.account_type IS DISTINCT FROM n.account_type, 'account_type', NULL),
        if(o.account_status IS DISTINCT FROM n.account_status, 'account_status', NULL),
        if(o.open_date IS DISTINCT FROM n.open_date, 'open_date', NULL),
        if(o.product_tier IS DISTINCT FROM n.product_tier, 'product_tier', NULL),
        if(o.digital_channel IS DISTINCT FROM n.digital_channel, 'digital_channel', NULL),
        if(o.credit_limit IS DISTINCT FROM n.credit_limit, 'credit_limit', NULL),
        if(o.current_balance IS DISTINCT FROM n.current_balance, 'current_balance', NULL),
        if(o.last_activity_date IS DISTINCT FROM n.last_activity_date, 'last_activity_date', NULL)
    )) AS changed_fields,
    o.account_status AS old_status, n.account_status AS new_status,
    o.current_balance AS old_balance, n.current_balance AS new_balance
FROM upsert_dim_accounts n
LEFT JOIN dim_accounts o ON o.account_id = n.account_id
WHERE changed_fields IS DISTINCT FROM ''
