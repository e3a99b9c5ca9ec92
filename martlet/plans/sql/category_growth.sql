SELECT category,
       CASE WHEN c1 > 0 THEN sign(s1) * ((2 * abs(s1) + c1) // (2 * c1)) / 100.0 END AS avg_monthly_revenue_h1,
       CASE WHEN c2 > 0 THEN sign(s2) * ((2 * abs(s2) + c2) // (2 * c2)) / 100.0 END AS avg_monthly_revenue_h2,
       CASE WHEN c1 > 0 AND c2 > 0
            THEN sign(s2 * c1 - s1 * c2) * ((2 * abs(s2 * c1 - s1 * c2) + c1 * c2) // (2 * c1 * c2)) / 100.0 END AS absolute_growth,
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
            FROM rep_category_performance GROUP BY 1, 2) m
      GROUP BY 1) t
