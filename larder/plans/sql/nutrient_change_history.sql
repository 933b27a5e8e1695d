-- over: product_feed and product_batch
, versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, last_modified_t ORDER BY
            product_name ASC NULLS LAST, brand_name ASC NULLS LAST, category_code ASC NULLS LAST, countries_multi ASC NULLS LAST, nutriscore_grade ASC NULLS LAST, nova_group ASC NULLS LAST, environmental_score_grade ASC NULLS LAST, energy_kcal_100g ASC NULLS LAST, fat_100g ASC NULLS LAST, saturated_fat_100g ASC NULLS LAST, sugars_100g ASC NULLS LAST, salt_100g ASC NULLS LAST, proteins_100g ASC NULLS LAST, fiber_100g ASC NULLS LAST, sodium_100g ASC NULLS LAST) AS n
        FROM cleaned WHERE last_modified_t IS NOT NULL
    ) WHERE n = 1
),
long_values AS (
    SELECT code, last_modified_t, 'energy_kcal_100g' AS nutrient, energy_kcal_100g AS v FROM versions
    UNION ALL SELECT code, last_modified_t, 'fat_100g', fat_100g FROM versions
    UNION ALL SELECT code, last_modified_t, 'saturated_fat_100g', saturated_fat_100g FROM versions
    UNION ALL SELECT code, last_modified_t, 'sugars_100g', sugars_100g FROM versions
    UNION ALL SELECT code, last_modified_t, 'salt_100g', salt_100g FROM versions
    UNION ALL SELECT code, last_modified_t, 'proteins_100g', proteins_100g FROM versions
    UNION ALL SELECT code, last_modified_t, 'fiber_100g', fiber_100g FROM versions
),
known AS (
    SELECT code, nutrient, last_modified_t, new_value,
           lag(new_value) OVER (PARTITION BY code, nutrient ORDER BY last_modified_t) AS old_value
    FROM (SELECT code, nutrient, last_modified_t, TRY_CAST(CAST(v AS VARCHAR) AS DECIMAL(10,2)) AS new_value FROM long_values)
    WHERE new_value IS NOT NULL
)
SELECT code, nutrient, last_modified_t AS changed_at, old_value, new_value FROM known WHERE old_value <> new_value
