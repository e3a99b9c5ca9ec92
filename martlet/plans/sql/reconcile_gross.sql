SELECT COUNT(*) AS mismatched_non_promo_orders
FROM (SELECT purchase_key, SUM(CAST(item_price_at_purchase AS DECIMAL(18, 8)) * quantity) AS gross
      FROM fct_purchases_items GROUP BY 1) g
JOIN fct_purchases o ON o.purchase_key = g.purchase_key
WHERE NOT o.is_promo_order AND o.total_basket_value IS NOT NULL
  AND abs(g.gross - CAST(o.total_basket_value AS DECIMAL(18, 8))) > 0.05
