SELECT item_key, priced.price AS price_including_vat, priced.at AS valid_from_utc
FROM item_peaks WHERE priced IS NOT NULL
