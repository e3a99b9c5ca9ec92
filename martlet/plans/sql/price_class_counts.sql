SELECT price_type, COUNT(*) AS count_price_types FROM dim_item_history GROUP BY 1
