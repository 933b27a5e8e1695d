-- over: product_feed and product_batch
SELECT * FROM silver
