SELECT (SELECT COUNT(*) FROM fct_purchases o WHERE NOT EXISTS
            (SELECT 1 FROM dim_customer c WHERE c.customer_key = o.customer_key)) AS invalid_customer_rows,
       (SELECT COUNT(*) FROM fct_purchases_items l WHERE NOT EXISTS
            (SELECT 1 FROM dim_item i WHERE i.item_key = l.item_key)) AS invalid_item_rows
