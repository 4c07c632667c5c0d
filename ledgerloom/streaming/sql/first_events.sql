SELECT * FROM typed_events WHERE copy_no = 1
