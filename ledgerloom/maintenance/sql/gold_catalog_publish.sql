SELECT delivery_no, account_type, segment, count(*) AS fact_rows,
    count(DISTINCT account_sk) AS account_count, count(DISTINCT customer_sk) AS customer_count,
    as_total(amount) AS total_amount
FROM loads l
JOIN loaded_facts f ON f.load_no <= l.load_no
JOIN accounts_after_load a ON a.load_no = l.load_no AND as_key(a.account_id) = account_sk
JOIN customers_after_load c ON c.load_no = l.load_no AND as_key(c.customer_id) = customer_sk
GROUP BY delivery_no, account_type, segment
