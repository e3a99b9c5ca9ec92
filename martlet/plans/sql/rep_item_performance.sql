SELECT * FROM rep_item_performance
