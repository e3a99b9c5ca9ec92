SELECT COUNT(*) AS invalid_item_rows
FROM (SELECT trim(unnest(string_split(items_in_basket, ','))) AS item_key
      FROM fct_purchases WHERE items_in_basket IS NOT NULL) p
WHERE NOT EXISTS (SELECT 1 FROM dim_item i WHERE i.item_key = p.item_key)
