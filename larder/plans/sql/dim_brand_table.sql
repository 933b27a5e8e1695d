SELECT * FROM dim_brand
