SELECT category, item_name_en, CAST(ROUND(SUM(CAST(revenue AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_revenue,
       SUM(units_sold) AS total_units
FROM rep_item_performance GROUP BY 1, 2
ORDER BY total_revenue DESC, category ASC NULLS LAST, item_name_en ASC NULLS LAST
LIMIT 20
