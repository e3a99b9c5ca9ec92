SELECT o.purchase_key, o.total_basket_value AS recorded_basket_value,
       CAST(d.discounted AS DOUBLE) AS discounted_basket_value, CAST(d.gross AS DOUBLE) AS gross_basket_value,
       CAST(ROUND(d.discounted - CAST(o.total_basket_value AS DECIMAL(18, 8)), 2) AS DOUBLE) AS value_difference
FROM (SELECT l.purchase_key,
             SUM(CAST(l.item_price_at_purchase AS DECIMAL(18, 8)) * l.quantity) AS gross,
             SUM(CAST(l.item_price_at_purchase AS DECIMAL(18, 8)) * l.quantity
                 * (100 - COALESCE(p.discount_in_percentage, 0)) * CAST(0.01 AS DECIMAL(3, 2))) AS discounted
      FROM fct_purchases_items l
      LEFT JOIN dim_promo p ON p.item_key = l.item_key
       AND l.time_order_received_utc >= p.promo_start_utc AND l.time_order_received_utc < p.promo_end_utc
      GROUP BY 1) d
JOIN fct_purchases o ON o.purchase_key = d.purchase_key
WHERE o.total_basket_value IS NOT NULL
  AND abs(d.discounted - CAST(o.total_basket_value AS DECIMAL(18, 8))) > 0.05
