SELECT * FROM typed_transactions WHERE copy_no = 1
