SELECT r.category, r.total_revenue, r.total_units_sold, s.promo_unit_ratio, f.active_days, g.growth_rate,
       m.avg_monthly_change
FROM (SELECT category, CAST(ROUND(SUM(CAST(revenue AS DECIMAL(18, 2))), 2) AS DOUBLE) AS total_revenue,
             SUM(units_sold) AS total_units_sold
      FROM rep_category_performance GROUP BY 1) r
LEFT JOIN (SELECT category,
                  CASE WHEN SUM(units_sold) <> 0
                       THEN ((2 * CAST(SUM(promo_units_sold) AS HUGEINT) * 100 + SUM(units_sold)) // (2 * SUM(units_sold))) / 100.0 END AS promo_unit_ratio
           FROM rep_category_performance GROUP BY 1) s ON s.category IS NOT DISTINCT FROM r.category
LEFT JOIN (SELECT category, COUNT(DISTINCT order_date) AS active_days
           FROM rep_category_performance GROUP BY 1) f ON f.category IS NOT DISTINCT FROM r.category
LEFT JOIN (SELECT category,
                  CASE WHEN c1 > 0 AND c2 > 0 AND s1 <> 0
                       THEN sign(s2 * c1 - s1 * c2) * sign(s1)
                            * ((2 * abs(s2 * c1 - s1 * c2) * 100 + abs(c2 * s1)) // (2 * abs(c2 * s1))) / 100.0 END AS growth_rate
           FROM (SELECT category,
                        CAST(COALESCE(SUM(CASE WHEN month < DATE '2023-07-01' THEN cents END), 0) AS HUGEINT) AS s1,
                        CAST(COUNT(CASE WHEN month < DATE '2023-07-01' THEN 1 END) AS HUGEINT) AS c1,
                        CAST(COALESCE(SUM(CASE WHEN month >= DATE '2023-07-01' THEN cents END), 0) AS HUGEINT) AS s2,
                        CAST(COUNT(CASE WHEN month >= DATE '2023-07-01' THEN 1 END) AS HUGEINT) AS c2
                 FROM (SELECT category, date_trunc('month', order_date) AS month,
                              CAST(SUM(CAST(revenue AS DECIMAL(18, 2))) * 100 AS HUGEINT) AS cents
                       FROM rep_category_performance GROUP BY 1, 2) mm
                 GROUP BY 1) gg) g ON g.category IS NOT DISTINCT FROM r.category
LEFT JOIN (SELECT category, CAST(ROUND(AVG(change), 2) AS DOUBLE) AS avg_monthly_change
           FROM (SELECT category, rev - LAG(rev) OVER (PARTITION BY category ORDER BY month) AS change
                 FROM (SELECT category, date_trunc('month', order_date) AS month,
                              SUM(CAST(revenue AS DECIMAL(18, 2))) AS rev
                       FROM rep_category_performance GROUP BY 1, 2) mm) c
           GROUP BY 1 HAVING COUNT(change) > 0) m ON m.category IS NOT DISTINCT FROM r.category
