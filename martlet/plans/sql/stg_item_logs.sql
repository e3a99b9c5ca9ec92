SELECT * FROM stg_item_logs
