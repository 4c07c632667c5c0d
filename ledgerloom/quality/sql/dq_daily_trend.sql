WITH daily AS (
    SELECT transaction_date, channel, count(*) AS transaction_count, count(dq_flag) AS flagged_count
    FROM silver_transactions
    GROUP BY ALL
)
SELECT *, flagged_count / transaction_count AS flagged_share,
    (
        SELECT sum(w.flagged_count) / sum(w.transaction_count)
        FROM daily w
        WHERE w.channel IS NOT DISTINCT FROM d.channel
            AND d.transaction_date - w.transaction_date BETWEEN 1 AND 7
    ) AS prior_week_share
FROM daily d
