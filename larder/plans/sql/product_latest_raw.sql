-- standalone
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY code
        ORDER BY CASE WHEN regexp_full_match(trim(last_modified_t, ' '), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(last_modified_t, ' ') AS BIGINT) END DESC NULLS LAST,
                 creator ASC NULLS LAST, created_t ASC NULLS LAST, last_modified_t ASC NULLS LAST,
                 product_name ASC NULLS LAST, product_name_fr ASC NULLS LAST, product_name_en ASC NULLS LAST,
                 quantity ASC NULLS LAST, brands ASC NULLS LAST, main_category ASC NULLS LAST,
                 countries ASC NULLS LAST, ingredients_text ASC NULLS LAST, nutriscore_grade ASC NULLS LAST,
                 nova_group ASC NULLS LAST, environmental_score_grade ASC NULLS LAST,
                 energy_kcal_100g ASC NULLS LAST, fat_100g ASC NULLS LAST, saturated_fat_100g ASC NULLS LAST,
                 sugars_100g ASC NULLS LAST, fiber_100g ASC NULLS LAST, proteins_100g ASC NULLS LAST,
                 salt_100g ASC NULLS LAST, sodium_100g ASC NULLS LAST) AS rn
    FROM product_feed
    WHERE trim(code, ' ') <> ''
) WHERE rn = 1
