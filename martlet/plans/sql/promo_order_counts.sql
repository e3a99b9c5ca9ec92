SELECT is_promo_order, COUNT(*) AS order_count FROM fct_purchases GROUP BY 1
