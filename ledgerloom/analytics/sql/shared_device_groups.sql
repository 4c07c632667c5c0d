WITH RECURSIVE reach AS (
    SELECT customer_id, customer_id AS reached FROM dim_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r
    JOIN device_users a ON a.customer_id = r.reached
    JOIN device_users b ON b.device_id = a.device_id
)
SELECT r.customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
    count(DISTINCT device_id) AS group_devices
FROM reach r
LEFT JOIN device_users u ON u.customer_id = r.reached
GROUP BY r.customer_id
