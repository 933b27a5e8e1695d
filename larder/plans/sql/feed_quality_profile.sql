-- standalone
WITH parsed AS (
    SELECT code, CASE WHEN regexp_full_match(trim(last_modified_t, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(last_modified_t, ' ') AS BIGINT) END AS t,
           CASE WHEN regexp_full_match(trim(energy_kcal_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(energy_kcal_100g, ' ') AS DOUBLE) END AS energy,
           CASE WHEN regexp_full_match(trim(fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fat_100g, ' ') AS DOUBLE) END AS fat,
           CASE WHEN regexp_full_match(trim(salt_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(salt_100g, ' ') AS DOUBLE) END AS salt,
           CASE WHEN regexp_full_match(trim(sodium_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sodium_100g, ' ') AS DOUBLE) END AS sodium,
           CASE WHEN energy_kcal_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(energy_kcal_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(energy_kcal_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN fat_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fat_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN saturated_fat_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(saturated_fat_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(saturated_fat_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN sugars_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(sugars_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sugars_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN fiber_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(fiber_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fiber_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN proteins_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(proteins_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(proteins_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN salt_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(salt_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(salt_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END + CASE WHEN sodium_100g IS NOT NULL AND CASE WHEN regexp_full_match(trim(sodium_100g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sodium_100g, ' ') AS DOUBLE) END IS NULL THEN 1 ELSE 0 END AS junk
    FROM product_feed
),
distinct_rows AS (
    SELECT *, CASE WHEN regexp_full_match(trim(last_modified_t, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(last_modified_t, ' ') AS BIGINT) END AS t FROM (SELECT DISTINCT * FROM product_feed) WHERE trim(code, ' ') <> ''
),
latest AS (SELECT code, max(t) AS mt FROM distinct_rows GROUP BY code),
tied AS (
    SELECT d.code FROM distinct_rows d JOIN latest l ON d.code = l.code AND d.t = l.mt
    GROUP BY d.code HAVING count(*) >= 2
)
SELECT 'raw_rows' AS measure, CAST(count(*) AS BIGINT) AS value FROM parsed
UNION ALL SELECT 'null_codes', CAST(count(*) FILTER (WHERE code IS NULL) AS BIGINT) FROM parsed
UNION ALL SELECT 'blank_codes', CAST(count(*) FILTER (WHERE code IS NOT NULL AND trim(code, ' ') = '') AS BIGINT) FROM parsed
UNION ALL SELECT 'distinct_valid_codes', CAST(count(DISTINCT code) FILTER (WHERE trim(code, ' ') <> '') AS BIGINT) FROM parsed
UNION ALL SELECT 'tied_latest_codes', CAST(count(*) AS BIGINT) FROM tied
UNION ALL SELECT 'null_edit_times', CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) FROM parsed
UNION ALL SELECT 'energy_above_1000', CAST(count(*) FILTER (WHERE energy > 1000) AS BIGINT) FROM parsed
UNION ALL SELECT 'fat_out_of_range', CAST(count(*) FILTER (WHERE fat < 0 OR fat > 100) AS BIGINT) FROM parsed
UNION ALL SELECT 'salt_missing_sodium_present', CAST(count(*) FILTER (WHERE salt IS NULL AND sodium IS NOT NULL) AS BIGINT) FROM parsed
UNION ALL SELECT 'imputed_salt_above_100', CAST(count(*) FILTER (WHERE (salt IS NULL OR NOT salt BETWEEN 0 AND 100) AND sodium * 2.5 > 100) AS BIGINT) FROM parsed
UNION ALL SELECT 'exact_duplicate_rows', CAST((SELECT count(*) FROM product_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_feed)) AS BIGINT)
UNION ALL SELECT 'junk_nutrient_values', CAST(sum(junk) AS BIGINT) FROM parsed
