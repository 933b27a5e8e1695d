-- with: batch
SELECT * FROM fact WHERE product_sk NOT IN (SELECT product_sk FROM batch_fact)
UNION ALL
SELECT * FROM batch_fact
