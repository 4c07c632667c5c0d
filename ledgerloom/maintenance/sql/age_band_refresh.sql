WITH aged AS (
    SELECT customer_id, age_band AS old_band,
        (2027 - year(dob) - (strftime(dob, '%m-%d') > '04-01')::INTEGER)::INTEGER AS age
    FROM silver_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq_no) = 1
)
SELECT customer_id, age, old_band, as_age_band(age) AS new_band
FROM aged
WHERE age IS NOT NULL AND old_band IS DISTINCT FROM new_band
