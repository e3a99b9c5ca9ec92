SELECT category,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter' WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       CAST(ROUND(AVG(CAST(revenue AS DECIMAL(18, 2))), 2) AS DOUBLE) AS avg_revenue
FROM rep_category_performance GROUP BY 1, 2
