SELECT grouping(month_start, transaction_type, channel)::INTEGER AS total_level,
    month_start, transaction_type, channel, count(*) AS transaction_count,
    count(DISTINCT customer_id) AS customer_count,
    as_total(amount) AS total_amount, avg(amount) AS mean_amount
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM owned_transactions)
GROUP BY CUBE (month_start, transaction_type, channel)
HAVING count(*) > 0
