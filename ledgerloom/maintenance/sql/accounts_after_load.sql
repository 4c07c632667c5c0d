SELECT l.load_no, a.* EXCLUDE (load_no, delivery_no)
FROM loads l
JOIN listed_accounts a ON a.load_no <= l.load_no
QUALIFY row_number() OVER (PARTITION BY l.load_no, account_id ORDER BY a.load_no DESC) = 1
