SELECT * EXCLUDE (seq_no)
FROM account_versions
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY changed_at DESC NULLS LAST, seq_no DESC
) = 1
