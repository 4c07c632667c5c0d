SELECT *, reported_balance - previous_balance - movement_amount AS difference,
    if(reported_balance IS NULL OR previous_balance IS NULL, 'UNCHECKED', 'BREAK') AS status
FROM (
    SELECT a.delivery_no, a.account_id, previous_balance::DECIMAL(38, 2) AS previous_balance,
        count(t.seq_no) AS movement_count, as_total(moved) AS movement_amount,
        balance AS reported_balance
    FROM (
        SELECT *, lag(balance, 1, 0) OVER earlier AS previous_balance,
            lag(load_no, 1, 0) OVER earlier AS previous_load
        FROM listed_accounts
        WINDOW earlier AS (PARTITION BY account_id ORDER BY load_no)
    ) a
    LEFT JOIN (
        SELECT *, CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END moved
        FROM delivered_transactions JOIN loads USING (delivery_no)
    ) t ON t.account_id = a.account_id AND t.load_no > previous_load AND t.load_no <= a.load_no
    WHERE a.delivery_no IS NOT NULL
    GROUP BY a.delivery_no, a.account_id, previous_balance, balance
)
WHERE reported_balance - previous_balance - movement_amount IS DISTINCT FROM 0
