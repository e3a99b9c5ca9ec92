SELECT item_key, item_name_en, category, current_price_including_vat
FROM dim_item WHERE current_price_including_vat > 0
