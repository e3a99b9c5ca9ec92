SELECT * FROM dim_item_history
