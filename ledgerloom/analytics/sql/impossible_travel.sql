WITH uses AS (
    SELECT *, try_cast(split_part(coordinates, ',', 1) AS DOUBLE) AS lat,
        try_cast(split_part(coordinates, ',', 2) AS DOUBLE) AS lon
    FROM first_transactions
    WHERE channel IN ('POS', 'ATM') AND account_id IS NOT NULL AND transaction_timestamp IS NOT NULL
        AND regexp_full_match(coordinates, '-?\d+(\.\d+)?,-?\d+(\.\d+)?')
        AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT seq_no, transaction_id, account_id, lag(seq_no) OVER trail AS previous_seq_no,
    date_diff('second', lag(transaction_timestamp) OVER trail, transaction_timestamp) AS gap_seconds,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat - lag(lat) OVER trail) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lag(lat) OVER trail))
        * sin(radians(lon - lag(lon) OVER trail) / 2) ** 2
    ))) AS distance_km
FROM uses
WINDOW trail AS (PARTITION BY account_id ORDER BY transaction_timestamp, seq_no)
QUALIFY gap_seconds <= 3600 AND distance_km > 500
