SELECT * FROM dim_promo
