SELECT category, CAST(ROUND(AVG(change), 2) AS DOUBLE) AS avg_monthly_change
FROM (SELECT category, rev - LAG(rev) OVER (PARTITION BY category ORDER BY month) AS change
      FROM (SELECT category, date_trunc('month', order_date) AS month, SUM(CAST(revenue AS DECIMAL(18, 2))) AS rev
            FROM rep_category_performance GROUP BY 1, 2) m) c
GROUP BY 1
HAVING COUNT(change) > 0
