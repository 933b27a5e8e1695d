-- with: batch
SELECT * FROM upserted_product
