WITH items AS (
    SELECT DISTINCT (customer_id, date_trunc('month', transaction_date)) AS basket,
        merchant_category AS category
    FROM owned_transactions
    WHERE transaction_type = 'DEBIT' AND transaction_date IS NOT NULL
        AND merchant_category IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS holders,
        (SELECT count(DISTINCT basket) FROM items) AS baskets
    FROM items
)
SELECT a.category, b.category AS other_category, count(*) AS basket_count,
    count(*) / a.baskets AS support, count(*) / a.holders AS confidence,
    confidence / (b.holders / a.baskets) AS lift
FROM counted a
JOIN counted b ON b.basket = a.basket AND b.category != a.category
GROUP BY a.category, b.category, a.baskets, a.holders, b.holders
HAVING count(*) * 50 >= a.baskets
