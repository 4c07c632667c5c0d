SELECT load_no, customer_id, segment
FROM (SELECT * FROM daily_customers UNION ALL BY NAME SELECT * FROM raw_customers) c
JOIN loads l ON c.delivery_no IS NULL OR c.delivery_no <= l.delivery_no
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY load_no, customer_id ORDER BY c.delivery_no DESC NULLS LAST, seq_no
) = 1
