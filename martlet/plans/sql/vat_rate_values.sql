SELECT DISTINCT vat_percentage FROM dim_item_history
