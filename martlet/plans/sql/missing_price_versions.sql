SELECT log_item_id, item_key, valid_from_utc FROM dim_item_history WHERE price_including_vat IS NULL
