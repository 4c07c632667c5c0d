SELECT * FROM current_balances
