SELECT * EXCLUDE (age) REPLACE (as_integer(risk_score) AS risk_score, as_date(dob) AS dob),
    as_age_band(age) AS age_band
FROM (SELECT *, floor((DATE '2026-04-01' - as_date(dob)) / 365.25) AS age FROM raw_customers)
