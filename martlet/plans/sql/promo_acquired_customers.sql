, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY time_order_received_utc, purchase_key) AS place FROM fct_purchases
),
firsts AS (
  SELECT customer_key, time_order_received_utc AS first_time, is_promo_order FROM ranked
  WHERE place = 1 AND time_order_received_utc + INTERVAL 2160 HOUR <= (SELECT max(time_order_received_utc) FROM fct_purchases)
),
followed AS (
  SELECT f.customer_key, f.is_promo_order, COUNT(r.purchase_key) AS later,
         COALESCE(SUM(CAST(r.total_basket_value AS DECIMAL(18, 6))), 0) AS spend
  FROM firsts f LEFT JOIN ranked r
    ON r.customer_key = f.customer_key AND r.place > 1 AND r.time_order_received_utc <= f.first_time + INTERVAL 2160 HOUR
  GROUP BY f.customer_key, f.is_promo_order
)
SELECT is_promo_order AS first_order_on_promo, COUNT(*) AS customers, COUNT(*) FILTER (WHERE later > 0) AS returned_customers,
       COUNT(*) FILTER (WHERE later > 0) / COUNT(*) AS return_rate, SUM(later) / COUNT(*) AS avg_later_orders,
       CAST(SUM(spend) AS DOUBLE) / COUNT(*) AS avg_later_spend
FROM followed GROUP BY is_promo_order
