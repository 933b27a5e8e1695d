SELECT CAST((SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_sk = f.product_sk)) AS BIGINT) AS missing_product,
       CAST((SELECT count(*) FROM fact f WHERE f.time_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_sk = f.time_sk)) AS BIGINT) AS missing_time,
       (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_sk = f.product_sk)) = 0
       AND (SELECT count(*) FROM fact f WHERE f.time_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_sk = f.time_sk)) = 0 AS passed
