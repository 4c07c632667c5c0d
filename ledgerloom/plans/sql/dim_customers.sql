SELECT as_key(customer_id) AS customer_sk, * EXCLUDE (seq_no, dob)
FROM silver_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq_no) = 1
