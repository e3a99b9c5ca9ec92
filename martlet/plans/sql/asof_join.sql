SELECT purchase_key, time_order_received_utc, CAST(entry_index AS BIGINT) AS entry_index, item_key,
       item_count, price AS price_including_vat
FROM priced_entries
