SELECT item_name_en, category,
       CAST(ROUND(AVG(CAST(promo_unit_share AS DECIMAL(18, 3))), 2) AS DOUBLE) AS promo_dependency,
       CAST(ROUND(SUM(CAST(revenue AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_revenue
FROM rep_item_performance GROUP BY 1, 2
