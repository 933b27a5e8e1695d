, before AS (
    SELECT 'rows' AS measure, count(*) AS v FROM product_feed
    UNION ALL SELECT 'repeated_barcodes', count(*) FROM (
        SELECT code FROM product_feed WHERE trim(code, ' ') <> '' GROUP BY code HAVING count(*) > 1)
    UNION ALL SELECT 'brand_spellings', count(DISTINCT trim(brands, ' ')) FILTER (WHERE trim(brands, ' ') <> '') FROM product_feed
    UNION ALL SELECT 'out_of_range_values', sum(CASE WHEN CASE WHEN regexp_full_match(trim(energy_kcal_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(energy_kcal_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(energy_kcal_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(energy_kcal_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 1000 THEN 1 ELSE 0 END + CASE WHEN CASE WHEN regexp_full_match(trim(fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fat_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fat_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN CASE WHEN regexp_full_match(trim(saturated_fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(saturated_fat_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(saturated_fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(saturated_fat_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN CASE WHEN regexp_full_match(trim(sugars_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sugars_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(sugars_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sugars_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN CASE WHEN regexp_full_match(trim(salt_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(salt_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(salt_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(salt_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN CASE WHEN regexp_full_match(trim(proteins_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(proteins_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(proteins_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(proteins_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN CASE WHEN regexp_full_match(trim(fiber_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fiber_100g, ' ') AS DOUBLE) END IS NOT NULL AND NOT CASE WHEN regexp_full_match(trim(fiber_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fiber_100g, ' ') AS DOUBLE) END BETWEEN 0 AND 100 THEN 1 ELSE 0 END) FROM product_feed
    UNION ALL SELECT 'missing_names', count(*) FILTER (WHERE product_name IS NULL AND product_name_fr IS NULL AND product_name_en IS NULL) FROM product_feed
),
after AS (
    SELECT 'rows' AS measure, count(*) AS v FROM silver
    UNION ALL SELECT 'repeated_barcodes', count(*) FROM (SELECT code FROM silver GROUP BY code HAVING count(*) > 1)
    UNION ALL SELECT 'brand_spellings', count(*) FROM dim_brand
    UNION ALL SELECT 'out_of_range_values', sum(CASE WHEN energy_kcal_100g IS NOT NULL AND NOT energy_kcal_100g BETWEEN 0 AND 1000 THEN 1 ELSE 0 END + CASE WHEN fat_100g IS NOT NULL AND NOT fat_100g BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN saturated_fat_100g IS NOT NULL AND NOT saturated_fat_100g BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN sugars_100g IS NOT NULL AND NOT sugars_100g BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN salt_100g IS NOT NULL AND NOT salt_100g BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN proteins_100g IS NOT NULL AND NOT proteins_100g BETWEEN 0 AND 100 THEN 1 ELSE 0 END + CASE WHEN fiber_100g IS NOT NULL AND NOT fiber_100g BETWEEN 0 AND 100 THEN 1 ELSE 0 END) FROM silver
    UNION ALL SELECT 'missing_names', count(*) FILTER (WHERE product_name IS NULL) FROM silver
)
SELECT b.measure, CAST(coalesce(b.v, 0) AS BIGINT) AS before, CAST(coalesce(a.v, 0) AS BIGINT) AS after
FROM before b JOIN after a ON b.measure = a.measure
