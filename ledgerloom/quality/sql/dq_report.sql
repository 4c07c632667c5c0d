SELECT coalesce(dq_flag, 'CLEAN') AS dq_flag, count(*) AS silver_rows, count(f.seq_no) AS fact_rows,
    as_total(t.amount) AS total_amount, count(*) / sum(count(*)) OVER () AS share
FROM silver_transactions t
LEFT JOIN owned_transactions f ON f.seq_no = t.seq_no
GROUP BY 1
