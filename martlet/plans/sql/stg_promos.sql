SELECT * FROM stg_promos
