SELECT category, promo_units, units - promo_units AS non_promo_units,
       CASE WHEN units <> 0 THEN ((2 * CAST(promo_units AS HUGEINT) * 100 + units) // (2 * units)) / 100.0 END AS promo_unit_ratio
FROM (SELECT category, SUM(promo_units_sold) AS promo_units, SUM(units_sold) AS units
      FROM rep_category_performance GROUP BY 1) t
