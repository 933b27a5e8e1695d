-- standalone
WITH v AS (
    SELECT
        CASE WHEN regexp_full_match(trim(energy_kcal_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(energy_kcal_100g, ' ') AS DOUBLE) END AS energy_kcal_100g,
        CASE WHEN regexp_full_match(trim(fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fat_100g, ' ') AS DOUBLE) END AS fat_100g,
        CASE WHEN regexp_full_match(trim(saturated_fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(saturated_fat_100g, ' ') AS DOUBLE) END AS saturated_fat_100g,
        CASE WHEN regexp_full_match(trim(sugars_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sugars_100g, ' ') AS DOUBLE) END AS sugars_100g,
        CASE WHEN regexp_full_match(trim(salt_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(salt_100g, ' ') AS DOUBLE) END AS salt_100g,
        CASE WHEN regexp_full_match(trim(proteins_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(proteins_100g, ' ') AS DOUBLE) END AS proteins_100g,
        CASE WHEN regexp_full_match(trim(fiber_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fiber_100g, ' ') AS DOUBLE) END AS fiber_100g,
        CASE WHEN regexp_full_match(trim(sodium_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sodium_100g, ' ') AS DOUBLE) END AS sodium_100g
    FROM product_feed WHERE trim(code, ' ') <> ''
),
per AS (
    SELECT 'energy_kcal_100g' AS nutrient, energy_kcal_100g AS x, 0 AS lo, 1000 AS hi, FALSE AS imp FROM v
    UNION ALL SELECT 'fat_100g', fat_100g, 0, 100, FALSE FROM v
    UNION ALL SELECT 'saturated_fat_100g', saturated_fat_100g, 0, 100, FALSE FROM v
    UNION ALL SELECT 'sugars_100g', sugars_100g, 0, 100, FALSE FROM v
    UNION ALL SELECT 'salt_100g', salt_100g, 0, 100, (salt_100g IS NULL OR NOT salt_100g BETWEEN 0 AND 100) AND sodium_100g IS NOT NULL FROM v
    UNION ALL SELECT 'proteins_100g', proteins_100g, 0, 100, FALSE FROM v
    UNION ALL SELECT 'fiber_100g', fiber_100g, 0, 100, FALSE FROM v
    UNION ALL SELECT 'sodium_100g', sodium_100g, NULL, NULL, FALSE FROM v
)
SELECT nutrient,
       CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND lo IS NOT NULL AND NOT x BETWEEN lo AND hi) AS BIGINT) AS out_of_range,
       CAST(count(*) FILTER (WHERE imp) AS BIGINT) AS imputed,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND (lo IS NULL OR x BETWEEN lo AND hi)) AS BIGINT) AS kept
FROM per GROUP BY nutrient
