SELECT * FROM stg_purchase_logs
