WITH RECURSIVE spread AS (
    SELECT 0 AS iteration, customer_id, risk_score, 0::BIGINT AS device_count,
        risk_score::DOUBLE AS network_risk
    FROM dim_customers
    WHERE risk_score BETWEEN 1 AND 10
    UNION ALL
    SELECT iteration + 1, customer_id, risk_score, count(device_id),
        (risk_score + coalesce(avg(device_mean) FILTER (device_id IS NOT NULL), risk_score)) / 2
    FROM (
        SELECT s.*, device_id, avg(network_risk) OVER (PARTITION BY device_id) AS device_mean
        FROM spread s
        LEFT JOIN device_users u ON u.customer_id = s.customer_id
        WHERE iteration < 10
    )
    GROUP BY iteration, customer_id, risk_score
)
SELECT * EXCLUDE (iteration) FROM spread WHERE iteration = 10
