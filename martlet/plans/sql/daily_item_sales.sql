SELECT o.time_order_received_date AS order_date, l.item_key, i.item_name_en,
       AVG(l.item_price_at_purchase) AS avg_price, SUM(l.quantity) AS units_sold
FROM fct_purchases_items l
JOIN fct_purchases o ON o.purchase_key = l.purchase_key
JOIN dim_item i ON i.item_key = l.item_key
GROUP BY 1, 2, 3
