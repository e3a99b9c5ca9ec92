SELECT x.item_key AS item_a_key, y.item_key AS item_b_key, COUNT(*) AS times_bought_together
FROM fct_purchases_items x
JOIN fct_purchases_items y ON x.purchase_key = y.purchase_key AND x.item_key < y.item_key
GROUP BY 1, 2
