-- One row per first copy and usable rule that it breaks.
WITH fields AS (
    SELECT *
    FROM (
        SELECT seq_no, transaction_id, account_id, date_raw AS transaction_date, transaction_time,
            transaction_type, merchant_category, amount_raw AS amount, currency_raw AS currency,
            channel
        FROM first_transactions
    ) UNPIVOT INCLUDE NULLS (sent FOR field_name IN (COLUMNS(* EXCLUDE (seq_no))))
)
SELECT seq_no, rule_id, rule_set, dq_flag,
    rule_id = min(rule_id) OVER (PARTITION BY seq_no, rule_set) AS is_first
FROM fields
JOIN checked_rules USING (field_name)
WHERE usable AND CASE
    WHEN sent IS NULL THEN rule_kind = 'required'
    WHEN rule_kind = 'decimal' THEN as_money(sent) IS NULL
    WHEN rule_kind = 'date' THEN as_date(sent) IS NULL
    WHEN rule_kind = 'time' THEN as_time(sent) IS NULL
    WHEN rule_kind = 'domain' THEN NOT list_contains(allowed, sent)
    WHEN rule_kind = 'reference' THEN sent NOT IN (SELECT account_id FROM dim_accounts)
END
