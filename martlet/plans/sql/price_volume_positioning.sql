SELECT category, item_name_en,
       CAST(ROUND(AVG(CAST(avg_unit_price AS DECIMAL(18, 3))), 2) AS DOUBLE) AS avg_price,
       SUM(units_sold) AS total_units
FROM rep_item_performance GROUP BY 1, 2
