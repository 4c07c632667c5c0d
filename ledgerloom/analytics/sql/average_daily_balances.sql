WITH calendar AS (
    SELECT account_id, coalesce(current_balance, 0) AS final_balance,
        unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day
    FROM dim_accounts
),
daily AS (
    SELECT account_id, day,
        final_balance - coalesce(sum(signed_amount) FILTER (transaction_date > day), 0) AS balance
    FROM calendar
    LEFT JOIN first_transactions USING (account_id)
    GROUP BY account_id, day, final_balance
)
SELECT account_id,
    (sign(sum(balance)) * (((abs(sum(balance)) * 100)::HUGEINT + 45) // 90))::DECIMAL(36, 0) * 0.01
        AS average_balance,
    min(balance) AS lowest_balance, first(day ORDER BY balance, day) AS lowest_date,
    (count(*) FILTER (balance < 0))::INTEGER AS days_overdrawn
FROM daily
GROUP BY account_id
