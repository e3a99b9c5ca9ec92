SELECT * FROM fct_purchases
