WITH openings AS (
    SELECT account_id, delivery_no, balance
    FROM listed_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY load_no DESC) = 1
),
judged AS (
    SELECT e.account_id, signed_amount, transaction_timestamp,
        o.delivery_no IS NULL OR NOT (
            EXISTS (SELECT 1 FROM raw_transactions r WHERE r.transaction_id = e.transaction_id)
            OR EXISTS (
                SELECT 1
                FROM daily_transactions d
                WHERE d.transaction_id = e.transaction_id AND d.delivery_no <= o.delivery_no
            )
        ) AS pending
    FROM first_events e
    LEFT JOIN openings o USING (account_id)
    WHERE e.account_id IS NOT NULL
)
SELECT account_id, delivery_no AS opening_delivery, coalesce(balance, 0) AS opening_balance,
    count(*) FILTER (pending) AS pending_events,
    coalesce(balance, 0) + coalesce(sum(signed_amount) FILTER (pending), 0) AS current_balance,
    max(transaction_timestamp) AS last_transaction_timestamp
FROM openings
FULL JOIN judged USING (account_id)
GROUP BY account_id, delivery_no, balance
