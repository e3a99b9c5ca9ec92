SELECT category, CAST(ROUND(SUM(CAST(revenue AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(AVG(CAST(promo_unit_share AS DECIMAL(18, 3))), 2) AS DOUBLE) AS avg_promo_unit_share,
       CAST(ROUND(AVG(CAST(promo_order_share AS DECIMAL(18, 3))), 2) AS DOUBLE) AS avg_promo_order_share
FROM rep_category_performance GROUP BY 1
