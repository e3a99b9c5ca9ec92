WITH
raw_item_logs AS (SELECT * FROM item_logs UNION ALL SELECT * FROM item_logs_next),
raw_promotions AS (SELECT * FROM promotions UNION ALL SELECT * FROM promotions_next),
raw_purchase_logs AS (SELECT * FROM purchase_logs UNION ALL SELECT * FROM purchase_logs_next),
