SELECT DISTINCT customer_id, device_id FROM owned_transactions WHERE device_id != ''
