SELECT seq_no, transaction_id,
    CASE
        WHEN transaction_id IS NULL OR account_id IS NULL OR transaction_type IS NULL
            OR channel IS NULL OR amount IS NULL OR transaction_date IS NULL
            THEN 'NULL_REQUIRED'
        WHEN transaction_type NOT IN ('DEBIT', 'CREDIT', 'FEE', 'REVERSAL')
            OR channel NOT IN ('POS', 'APP', 'ATM', 'EFT', 'USSD', 'INTERNAL')
            THEN 'TYPE_MISMATCH'
    END AS lenient_flag,
    dq_flag AS strict_flag
FROM silver_transactions
