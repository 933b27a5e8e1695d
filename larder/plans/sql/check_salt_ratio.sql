SELECT CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE salt_100g IS NULL OR abs(salt_100g - 2.5 * sodium_100g) > 0.02) AS BIGINT) AS violations,
       count(*) FILTER (WHERE salt_100g IS NULL OR abs(salt_100g - 2.5 * sodium_100g) > 0.02) = 0 AS passed
FROM all_kpi WHERE sodium_100g > 0
