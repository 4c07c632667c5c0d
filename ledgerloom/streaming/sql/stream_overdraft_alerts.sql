SELECT seq_no, transaction_id, account_id, balance_floor,
    balance_after - signed_amount AS balance_before, balance_after
FROM (
    SELECT *, -coalesce(credit_limit, 0)::DECIMAL(18, 2) AS balance_floor,
        coalesce(current_balance, 0)
            + sum(signed_amount) OVER (PARTITION BY account_id ORDER BY seq_no) AS balance_after
    FROM first_events
    JOIN dim_accounts USING (account_id)
)
WHERE balance_before >= balance_floor AND balance_after < balance_floor
