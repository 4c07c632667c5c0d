SELECT coalesce(c.dq_flag, 'CLEAN') AS current_flag, coalesce(p.dq_flag, 'CLEAN') AS proposed_flag,
    count(*) AS transaction_count, as_total(amount) AS total_amount
FROM first_transactions t
LEFT JOIN broken_rules c ON c.seq_no = t.seq_no AND c.is_first AND c.rule_set = 'current'
LEFT JOIN broken_rules p ON p.seq_no = t.seq_no AND p.is_first AND p.rule_set = 'proposed'
GROUP BY 1, 2
