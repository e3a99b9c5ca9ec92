SELECT o.time_order_received_date AS order_date, SUM(l.quantity) AS promo_items_sold
FROM fct_purchases_items l JOIN fct_purchases o ON o.purchase_key = l.purchase_key
WHERE l.was_on_promo GROUP BY 1
