SELECT item_history_key, COUNT(*) AS occurrences FROM dim_item_history GROUP BY 1 HAVING COUNT(*) > 1
