WITH marks AS (
    SELECT file_name,
        (SELECT max(transaction_timestamp) FROM typed_events e WHERE e.file_name < f.file_name)
            AS high_mark
    FROM (SELECT DISTINCT file_name FROM stream_events) f
)
SELECT DISTINCT seq_no, file_name, transaction_id, account_id, transaction_timestamp, high_mark,
    date_diff('second', transaction_timestamp, high_mark) AS late_seconds
FROM typed_events
JOIN marks USING (file_name)
WHERE late_seconds > 600
