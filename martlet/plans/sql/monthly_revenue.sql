SELECT strftime(time_order_received_utc, '%Y-%m') AS order_month,
       CAST(ROUND(SUM(CAST(total_basket_value AS DECIMAL(18, 8))), 2) AS DOUBLE) AS total_revenue_in_euros
FROM fct_purchases GROUP BY 1
