SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, merchant_category)::INTEGER
        AS spend_rank,
    merchant_category, sum(amount) AS spend, count(*) AS transaction_count,
    sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY customer_id))::DOUBLE AS spend_share
FROM owned_transactions
WHERE transaction_type = 'DEBIT' AND amount > 0 AND merchant_category IS NOT NULL
GROUP BY customer_id, merchant_category
QUALIFY spend_rank <= 3
