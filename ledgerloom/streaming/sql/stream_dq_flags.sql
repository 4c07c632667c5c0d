SELECT seq_no, file_name, transaction_id, account_id, amount, dq_flag,
    if(dq_flag IS NULL, 'ACCEPTED', 'QUARANTINED') AS destination
FROM flagged_copies
WHERE live
