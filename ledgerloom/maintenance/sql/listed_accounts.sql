-- The accounts of every load's own extract.
SELECT load_no, l.delivery_no, account_id, customer_ref AS customer_id, account_type,
    as_money(current_balance) AS balance
FROM (SELECT * FROM daily_accounts UNION ALL BY NAME SELECT * FROM raw_accounts) a
JOIN loads l ON l.delivery_no IS NOT DISTINCT FROM a.delivery_no
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_no, account_id ORDER BY seq_no) = 1
