SELECT p.item_a_key, p.item_b_key, p.times_bought_together,
       a.item_name_en AS item_a_name, a.category AS item_a_category,
       b.item_name_en AS item_b_name, b.category AS item_b_category
FROM (SELECT x.item_key AS item_a_key, y.item_key AS item_b_key, COUNT(*) AS times_bought_together
      FROM (SELECT purchase_key, item_key FROM fct_purchases_items) x
      JOIN (SELECT purchase_key, item_key FROM fct_purchases_items) y
        ON x.purchase_key = y.purchase_key AND x.item_key < y.item_key
      GROUP BY 1, 2
      ORDER BY times_bought_together DESC, item_a_key, item_b_key
      LIMIT 20) p
LEFT JOIN dim_item a ON a.item_key = p.item_a_key
LEFT JOIN dim_item b ON b.item_key = p.item_b_key
ORDER BY p.times_bought_together DESC, p.item_a_key, p.item_b_key
