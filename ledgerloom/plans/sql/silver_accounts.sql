SELECT * REPLACE (
    as_date(open_date) AS open_date,
    as_money(credit_limit) AS credit_limit,
    as_money(current_balance) AS current_balance,
    as_date(last_activity_date) AS last_activity_date
)
FROM raw_accounts
