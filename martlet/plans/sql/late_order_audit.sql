SELECT n.purchase_key, n.time_order_received_utc, n.customer_key,
       CASE WHEN EXISTS (SELECT 1 FROM fct_purchases o WHERE o.purchase_key = n.purchase_key)
            THEN 'resent' ELSE 'late' END AS reason
FROM (SELECT CAST(regexp_replace(time_order_received_utc, ' Z$', '') AS TIMESTAMP) AS time_order_received_utc,
             purchase_key, customer_key
      FROM purchase_logs_next) n
WHERE n.time_order_received_utc <= (SELECT MAX(time_order_received_utc) FROM fct_purchases)
