WITH states AS (
    SELECT *, (customer_id, account_status, product_tier, credit_limit) AS tracked
    FROM account_versions
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY seq_no DESC) = 1
),
changes AS (
    SELECT *
    FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
)
SELECT account_id, row_number() OVER timeline AS version_no,
    customer_id, account_status, product_tier, credit_limit, changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
