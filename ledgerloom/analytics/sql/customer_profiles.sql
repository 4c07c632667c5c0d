SELECT c.customer_id, segment, kyc_status, held.*, done.*,
    (
        SELECT channel
        FROM owned_transactions t
        WHERE t.customer_id = c.customer_id AND channel IS NOT NULL
        GROUP BY channel
        ORDER BY count(*) DESC, channel
        LIMIT 1
    ) AS main_channel
FROM dim_customers c,
LATERAL (
    SELECT count(*) AS account_count, as_total(current_balance) AS total_balance
    FROM dim_accounts a
    WHERE a.customer_id = c.customer_id
) held,
LATERAL (
    SELECT count(*) AS transaction_count,
        coalesce(sum(amount) FILTER (transaction_type = 'DEBIT'), 0) AS debit_total,
        coalesce(sum(amount) FILTER (transaction_type = 'CREDIT'), 0) AS credit_total,
        count(DISTINCT transaction_date) AS active_days, max(transaction_date) AS last_date,
        count(DISTINCT device_id) AS device_count
    FROM owned_transactions t
    WHERE t.customer_id = c.customer_id
) done
