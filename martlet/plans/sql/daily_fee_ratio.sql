SELECT order_date, avg_service_fee, avg_courier_fee, avg_basket_value,
       CASE WHEN basket_sum <> 0 AND n_fees > 0
            THEN sign(fee_sum) * sign(basket_sum)
                 * ((2 * abs(CAST(fee_sum * 100000000 AS HUGEINT) * n_basket) * 100 + abs(CAST(basket_sum * 100000000 AS HUGEINT) * n_fees))
                    // (2 * abs(CAST(basket_sum * 100000000 AS HUGEINT) * n_fees))) / 100.0 END AS fee_to_basket_ratio
FROM (SELECT time_order_received_date AS order_date,
             AVG(service_fee) AS avg_service_fee, AVG(courier_base_fee) AS avg_courier_fee,
             AVG(total_basket_value) AS avg_basket_value,
             SUM(CASE WHEN service_fee IS NOT NULL AND courier_base_fee IS NOT NULL
                      THEN CAST(service_fee AS DECIMAL(18, 8)) + CAST(courier_base_fee AS DECIMAL(18, 8)) END) AS fee_sum,
             COUNT(CASE WHEN service_fee IS NOT NULL AND courier_base_fee IS NOT NULL THEN 1 END) AS n_fees,
             SUM(CAST(total_basket_value AS DECIMAL(18, 8))) AS basket_sum,
             COUNT(total_basket_value) AS n_basket
      FROM fct_purchases GROUP BY 1) t
