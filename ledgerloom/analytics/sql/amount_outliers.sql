WITH debits AS (
    SELECT seq_no, transaction_id, account_id, amount
    FROM first_transactions
    WHERE transaction_type = 'DEBIT' AND amount IS NOT NULL
),
quartiles AS (
    SELECT account_id, count(*) AS debit_count,
        list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM debits
    GROUP BY account_id
)
SELECT *
FROM debits
JOIN quartiles USING (account_id)
WHERE debit_count >= 20
    AND amount > upper_quartile + 3 * (upper_quartile::DECIMAL(28, 2) - lower_quartile)
