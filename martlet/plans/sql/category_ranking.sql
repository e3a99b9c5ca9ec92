SELECT category, CAST(ROUND(SUM(CAST(revenue AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_revenue,
       SUM(units_sold) AS total_units_sold, SUM(orders) AS total_orders
FROM rep_category_performance GROUP BY 1
