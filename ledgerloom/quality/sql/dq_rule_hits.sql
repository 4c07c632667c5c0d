SELECT r.rule_id, r.rule_set, usable,
    if(usable, count(b.seq_no), NULL) AS violations,
    if(usable, count(*) FILTER (is_first), NULL) AS first_hits
FROM checked_rules r
LEFT JOIN broken_rules b ON b.rule_id = r.rule_id
GROUP BY r.rule_id, r.rule_set, usable
