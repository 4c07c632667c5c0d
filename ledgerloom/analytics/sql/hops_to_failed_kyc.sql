WITH RECURSIVE found (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM dim_customers WHERE kyc_status = 'FAILED'
    UNION ALL
    SELECT b.customer_id, min(f.hops) + 1, min(f.nearest_source)
    FROM found f
    JOIN device_users a ON a.customer_id = f.customer_id
    JOIN device_users b ON b.device_id = a.device_id
    WHERE b.customer_id NOT IN (SELECT customer_id FROM recurring.found)
    GROUP BY b.customer_id
)
SELECT * FROM found
