SELECT * FROM rep_category_performance
