WITH regular AS (
    SELECT account_id, transaction_type, amount, min(transaction_date) AS paid_on
    FROM first_transactions
    WHERE transaction_type IN ('DEBIT', 'CREDIT') AND account_id IS NOT NULL AND amount IS NOT NULL
        AND transaction_date IS NOT NULL
    GROUP BY account_id, transaction_type, amount, date_trunc('month', transaction_date)
    HAVING count(*) = 1
),
runs AS (
    SELECT *, year(paid_on) * 12 + month(paid_on)
        - row_number() OVER (PARTITION BY account_id, transaction_type, amount ORDER BY paid_on) AS run
    FROM regular
)
SELECT account_id, transaction_type, amount, min(paid_on) AS first_date, max(paid_on) AS last_date,
    count(*)::INTEGER AS month_count
FROM runs
GROUP BY account_id, transaction_type, amount, run
HAVING count(*) >= 3
