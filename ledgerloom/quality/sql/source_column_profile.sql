-- Each feed gets one row without a seq_no, which isn't counted but keeps an empty feed's fields.
WITH cells AS (
    SELECT 'raw_accounts' AS source_table, seq_no, field_name, sent
    FROM (FROM raw_accounts UNION ALL BY NAME SELECT NULL AS seq_no)
    UNPIVOT INCLUDE NULLS (sent FOR field_name IN (COLUMNS(* EXCLUDE (seq_no))))
    UNION ALL
    SELECT 'raw_customers', seq_no, field_name, sent
    FROM (FROM raw_customers UNION ALL BY NAME SELECT NULL AS seq_no)
    UNPIVOT INCLUDE NULLS (sent FOR field_name IN (COLUMNS(* EXCLUDE (seq_no))))
    UNION ALL
    SELECT 'raw_transactions', seq_no, field_name, sent
    FROM (
        SELECT * EXCLUDE (location, metadata),
            location.province AS "location.province", location.city AS "location.city",
            location.coordinates AS "location.coordinates",
            metadata.device_id AS "metadata.device_id", metadata.session_id AS "metadata.session_id"
        FROM (FROM raw_transactions UNION ALL BY NAME SELECT NULL AS seq_no)
    ) UNPIVOT INCLUDE NULLS (sent FOR field_name IN (COLUMNS(* EXCLUDE (seq_no))))
),
counted AS (
    SELECT *, count(sent) OVER (PARTITION BY source_table, field_name, sent) AS frequency FROM cells
)
SELECT source_table, field_name, count(seq_no) AS row_count,
    count(seq_no) - count(sent) AS null_count,
    count(*) FILTER (regexp_full_match(sent, ' *')) AS blank_count,
    count(DISTINCT sent) AS distinct_count, max(length(sent))::INTEGER AS max_length,
    first(sent ORDER BY frequency DESC, sent) AS top_value, max(frequency) AS top_count
FROM counted
GROUP BY source_table, field_name
