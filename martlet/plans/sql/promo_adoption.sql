SELECT total_customers, promo_customers,
       CASE WHEN total_customers <> 0 THEN ((2 * CAST(promo_customers AS HUGEINT) * 100 + total_customers) // (2 * total_customers)) / 100.0 END AS pct_customers_using_promos
FROM (SELECT COUNT(DISTINCT customer_key) AS total_customers,
             COUNT(DISTINCT CASE WHEN is_promo_order THEN customer_key END) AS promo_customers
      FROM fct_purchases) t
