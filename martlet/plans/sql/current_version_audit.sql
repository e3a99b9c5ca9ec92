SELECT price_type, COUNT(*) AS items
FROM (SELECT price_type, ROW_NUMBER() OVER (PARTITION BY item_key
                                            ORDER BY valid_from_utc DESC, log_item_id DESC,
                                                     price_including_vat DESC NULLS LAST) AS rn
      FROM dim_item_history WHERE valid_to_utc IS NULL) t
WHERE rn = 1 GROUP BY 1
