, versions AS (
  SELECT item_key, category, valid_from_utc AS seen,
         lead(valid_from_utc) OVER (PARTITION BY item_key ORDER BY valid_from_utc, log_item_id, price_including_vat NULLS FIRST) AS until
  FROM dim_item_history
),
sold AS (
  SELECT strftime(l.time_order_received_utc, '%Y-%m') AS order_month, i.category AS now, v.category AS at_sale,
         l.quantity * CAST(l.item_price_at_purchase AS DECIMAL(18, 6)) AS revenue
  FROM fct_purchases_items l JOIN dim_item i ON i.item_key = l.item_key
  JOIN versions v ON v.item_key = l.item_key AND v.seen <= l.time_order_received_utc
                 AND (v.until IS NULL OR l.time_order_received_utc < v.until)
),
sides AS (
  SELECT order_month, now AS category, revenue AS current_part, 0 AS sale_part,
         CASE WHEN now IS DISTINCT FROM at_sale THEN revenue ELSE 0 END AS moved_in, 0 AS moved_out FROM sold
  UNION ALL
  SELECT order_month, at_sale, 0, revenue, 0, CASE WHEN now IS DISTINCT FROM at_sale THEN revenue ELSE 0 END FROM sold
)
SELECT order_month, category, CAST(round(SUM(current_part), 2) AS DOUBLE) AS revenue_current,
       CAST(round(SUM(sale_part), 2) AS DOUBLE) AS revenue_at_sale,
       CAST(round(SUM(moved_in), 2) AS DOUBLE) AS moved_in, CAST(round(SUM(moved_out), 2) AS DOUBLE) AS moved_out
FROM sides GROUP BY order_month, category
