WITH
raw_item_logs AS (SELECT * FROM item_logs),
raw_promotions AS (SELECT * FROM promotions),
raw_purchase_logs AS (SELECT * FROM purchase_logs),
