SELECT * FROM fct_purchases_items
