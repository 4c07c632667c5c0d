SELECT * FROM recent_transactions
