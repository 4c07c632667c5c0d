WITH ids AS (
    SELECT 'account' AS entity, account_id AS id FROM raw_accounts
    UNION
    SELECT 'customer', customer_id FROM raw_customers
    UNION
    SELECT 'transaction', transaction_id FROM raw_transactions
),
keyed AS (
    SELECT entity, as_key(id) AS sk, count(id) OVER (PARTITION BY entity, as_key(id)) AS sharers
    FROM ids
)
SELECT entity, count(sk) AS distinct_ids, count(DISTINCT sk) AS distinct_keys,
    count(*) FILTER (sharers > 1) AS colliding_ids,
    min(sk) AS min_key, max(sk) AS max_key, bit_xor(sk) AS key_checksum
FROM (SELECT unnest(['account', 'customer', 'transaction']) AS entity)
LEFT JOIN keyed USING (entity)
GROUP BY entity
