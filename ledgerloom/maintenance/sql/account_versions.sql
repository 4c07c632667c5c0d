-- The extract's accounts, without a time, and the usable updates.
SELECT *, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS seq_no FROM dim_accounts
UNION ALL
SELECT as_key(account_id), account_id, customer_ref, account_type, account_status,
    as_date(open_date), product_tier, digital_channel, as_money(credit_limit),
    as_money(current_balance), as_date(last_activity_date), changed_at, seq_no
FROM account_updates
WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
