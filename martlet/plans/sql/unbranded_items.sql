SELECT item_key, item_name_en, category, last_seen_in_logs_utc FROM dim_item WHERE brand_name = 'unknown_brand'
