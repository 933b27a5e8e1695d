-- Reference definitions of the cleaned delta batch, its keys under the stored
-- dimensions, the Type 1 product update and the batch facts.  Appended to the
-- star prelude for queries that start with '-- with: batch'.
,batch_text AS (
    SELECT code, product_name, product_name_fr, product_name_en, brands, main_category,
           countries, nutriscore_grade, environmental_score_grade,
           trim(last_modified_t, ' ') AS t_txt, trim(nova_group, ' ') AS nova_txt,
           trim(energy_kcal_100g, ' ') AS energy_kcal_100g_txt,
           trim(fat_100g, ' ') AS fat_100g_txt,
           trim(saturated_fat_100g, ' ') AS saturated_fat_100g_txt,
           trim(sugars_100g, ' ') AS sugars_100g_txt,
           trim(fiber_100g, ' ') AS fiber_100g_txt,
           trim(proteins_100g, ' ') AS proteins_100g_txt,
           trim(salt_100g, ' ') AS salt_100g_txt,
           trim(sodium_100g, ' ') AS sodium_100g_txt
    FROM product_batch
    WHERE trim(code, ' ') <> ''
),
batch_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS t_num,
           CASE WHEN regexp_full_match(nova_txt, '[+-]?[0-9]+') THEN TRY_CAST(nova_txt AS INTEGER) END AS nova_num,
           CASE WHEN regexp_full_match(energy_kcal_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(energy_kcal_100g_txt AS DOUBLE) END AS energy_kcal_100g_num,
           CASE WHEN regexp_full_match(fat_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fat_100g_txt AS DOUBLE) END AS fat_100g_num,
           CASE WHEN regexp_full_match(saturated_fat_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(saturated_fat_100g_txt AS DOUBLE) END AS saturated_fat_100g_num,
           CASE WHEN regexp_full_match(sugars_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(sugars_100g_txt AS DOUBLE) END AS sugars_100g_num,
           CASE WHEN regexp_full_match(fiber_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fiber_100g_txt AS DOUBLE) END AS fiber_100g_num,
           CASE WHEN regexp_full_match(proteins_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(proteins_100g_txt AS DOUBLE) END AS proteins_100g_num,
           CASE WHEN regexp_full_match(salt_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(salt_100g_txt AS DOUBLE) END AS salt_100g_num,
           CASE WHEN regexp_full_match(sodium_100g_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(sodium_100g_txt AS DOUBLE) END AS sodium_100g_num
    FROM batch_text
),
batch_cleaned AS (
    SELECT code,
           substring(coalesce(trim(product_name_fr, ' '), trim(product_name_en, ' '), trim(product_name, ' ')), 1, 255) AS product_name,
           substring(lower(trim(brands, ' ')), 1, 255) AS brand_name,
           substring(lower(trim(main_category, ' ')), 1, 255) AS category_code,
           trim(countries, ' ') AS countries_multi,
           t_num AS last_modified_t,
           nutriscore_grade,
           nova_num AS nova_group,
           environmental_score_grade,
           CASE WHEN energy_kcal_100g_num BETWEEN 0 AND 1000 THEN energy_kcal_100g_num END AS energy_kcal_100g,
           CASE WHEN fat_100g_num BETWEEN 0 AND 100 THEN fat_100g_num END AS fat_100g,
           CASE WHEN saturated_fat_100g_num BETWEEN 0 AND 100 THEN saturated_fat_100g_num END AS saturated_fat_100g,
           CASE WHEN sugars_100g_num BETWEEN 0 AND 100 THEN sugars_100g_num END AS sugars_100g,
           CASE WHEN salt_100g_num BETWEEN 0 AND 100 THEN salt_100g_num ELSE sodium_100g_num * 2.5 END AS salt_100g,
           CASE WHEN proteins_100g_num BETWEEN 0 AND 100 THEN proteins_100g_num END AS proteins_100g,
           CASE WHEN fiber_100g_num BETWEEN 0 AND 100 THEN fiber_100g_num END AS fiber_100g,
           sodium_100g_num AS sodium_100g
    FROM batch_parsed
),
batch_silver AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, 
            product_name ASC NULLS LAST, brand_name ASC NULLS LAST, category_code ASC NULLS LAST, countries_multi ASC NULLS LAST, nutriscore_grade ASC NULLS LAST, nova_group ASC NULLS LAST, environmental_score_grade ASC NULLS LAST, energy_kcal_100g ASC NULLS LAST, fat_100g ASC NULLS LAST, saturated_fat_100g ASC NULLS LAST, sugars_100g ASC NULLS LAST, salt_100g ASC NULLS LAST, proteins_100g ASC NULLS LAST, fiber_100g ASC NULLS LAST, sodium_100g ASC NULLS LAST) AS rn
        FROM batch_cleaned
    ) WHERE rn = 1
),
batch_brand_matched AS (
    SELECT s.spelling, d.brand_sk
    FROM (SELECT DISTINCT brand_name AS spelling FROM batch_silver WHERE brand_name <> '') s
    LEFT JOIN dim_brand d ON strip_accents(lower(s.spelling)) = strip_accents(lower(d.brand_name))
),
batch_brand_new AS (
    SELECT spelling, min(spelling) OVER (PARTITION BY strip_accents(lower(spelling))) AS member
    FROM batch_brand_matched WHERE brand_sk IS NULL
),
batch_brand_new_keys AS (
    SELECT member, CAST((SELECT coalesce(max(brand_sk), 0) FROM dim_brand) + row_number() OVER (ORDER BY member) AS BIGINT) AS brand_sk
    FROM (SELECT DISTINCT member FROM batch_brand_new)
),
batch_brand_lookup AS (
    SELECT spelling, brand_sk FROM batch_brand_matched WHERE brand_sk IS NOT NULL
    UNION ALL
    SELECT n.spelling, k.brand_sk FROM batch_brand_new n JOIN batch_brand_new_keys k ON n.member = k.member
),
batch_category_matched AS (
    SELECT s.spelling, d.category_sk
    FROM (SELECT DISTINCT category_code AS spelling FROM batch_silver WHERE category_code IS NOT NULL) s
    LEFT JOIN dim_category d ON strip_accents(lower(s.spelling)) = strip_accents(lower(d.category_code))
),
batch_category_new AS (
    SELECT spelling, min(spelling) OVER (PARTITION BY strip_accents(lower(spelling))) AS member
    FROM batch_category_matched WHERE category_sk IS NULL
),
batch_category_new_keys AS (
    SELECT member, CAST((SELECT coalesce(max(category_sk), 0) FROM dim_category) + row_number() OVER (ORDER BY member) AS BIGINT) AS category_sk
    FROM (SELECT DISTINCT member FROM batch_category_new)
),
batch_category_lookup AS (
    SELECT spelling, category_sk FROM batch_category_matched WHERE category_sk IS NOT NULL
    UNION ALL
    SELECT n.spelling, k.category_sk FROM batch_category_new n JOIN batch_category_new_keys k ON n.member = k.member
),
batch_keyed AS (
    SELECT s.*, bl.brand_sk, cl.category_sk AS primary_category_sk
    FROM batch_silver s
    LEFT JOIN batch_brand_lookup bl ON s.brand_name = bl.spelling
    LEFT JOIN batch_category_lookup cl ON s.category_code = cl.spelling
),
upserted_product AS (
    SELECT p.product_sk, p.code,
           CASE WHEN b.code IS NOT NULL THEN b.product_name ELSE p.product_name END AS product_name,
           CASE WHEN b.code IS NOT NULL THEN b.brand_sk ELSE p.brand_sk END AS brand_sk,
           CASE WHEN b.code IS NOT NULL THEN b.primary_category_sk ELSE p.primary_category_sk END AS primary_category_sk,
           CASE WHEN b.code IS NOT NULL THEN b.countries_multi ELSE p.countries_multi END AS countries_multi,
           p.effective_from, p.effective_to, p.is_current
    FROM dim_product p LEFT JOIN batch_keyed b ON p.code = b.code
    UNION ALL
    SELECT CAST((SELECT max(product_sk) FROM dim_product) + row_number() OVER (ORDER BY b.code) AS BIGINT), b.code,
           b.product_name, b.brand_sk, b.primary_category_sk, b.countries_multi,
           DATE '2026-07-01', CAST(NULL AS DATE), TRUE
    FROM batch_keyed b WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.code = b.code)
),
batch_fact_input AS (
    SELECT u.product_sk, b.* FROM batch_keyed b JOIN upserted_product u ON b.code = u.code AND u.is_current
),
batch_fact_rounded AS (
    SELECT product_sk, product_name, brand_name, nutriscore_grade, nova_group,
           environmental_score_grade AS ecoscore_grade,
           CASE WHEN last_modified_t IS NOT NULL THEN CAST(strftime(CAST(DATE '1970-01-01' + CAST((last_modified_t - ((last_modified_t % 86400) + 86400) % 86400) // 86400 AS INTEGER) AS DATE), '%Y%m%d') AS INTEGER) END AS time_sk,
           TRY_CAST(CAST(energy_kcal_100g AS VARCHAR) AS DECIMAL(10,2)) AS energy_kcal_100g,
           TRY_CAST(CAST(fat_100g AS VARCHAR) AS DECIMAL(10,2)) AS fat_100g,
           TRY_CAST(CAST(saturated_fat_100g AS VARCHAR) AS DECIMAL(10,2)) AS saturated_fat_100g,
           TRY_CAST(CAST(sugars_100g AS VARCHAR) AS DECIMAL(10,2)) AS sugars_100g,
           TRY_CAST(CAST(salt_100g AS VARCHAR) AS DECIMAL(10,2)) AS salt_100g,
           TRY_CAST(CAST(proteins_100g AS VARCHAR) AS DECIMAL(10,2)) AS proteins_100g,
           TRY_CAST(CAST(fiber_100g AS VARCHAR) AS DECIMAL(10,2)) AS fiber_100g,
           TRY_CAST(CAST(sodium_100g AS VARCHAR) AS DECIMAL(10,2)) AS sodium_100g
    FROM batch_fact_input
),
batch_fact AS (
    SELECT product_sk AS fact_sk, product_sk, time_sk,
           energy_kcal_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g,
           nutriscore_grade, nova_group, ecoscore_grade,
           CAST((CASE WHEN product_name IS NOT NULL THEN 4 ELSE 0 END
                 + CASE WHEN nutriscore_grade IS NOT NULL THEN 3 ELSE 0 END
                 + CASE WHEN brand_name IS NOT NULL THEN 3 ELSE 0 END) / 10 AS DECIMAL(3,2)) AS completeness_score,
           '[' || concat_ws(',',
               CASE WHEN product_name IS NULL THEN '"missing_name"' END,
               CASE WHEN nutriscore_grade IS NULL THEN '"missing_nutriscore"' END,
               CASE WHEN brand_name IS NULL THEN '"missing_brand"' END,
               CASE WHEN salt_100g > 25 THEN '"high_salt"' END,
               CASE WHEN sugars_100g > 80 THEN '"high_sugars"' END,
               CASE WHEN energy_kcal_100g > 900 THEN '"high_energy"' END) || ']' AS quality_issues_json
    FROM batch_fact_rounded
)
