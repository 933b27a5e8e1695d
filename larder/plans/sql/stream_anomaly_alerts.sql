-- over: product_feed and product_batch
, flagged AS (
    SELECT code, last_modified_t,
           coalesce(TRY_CAST(CAST(salt_100g AS VARCHAR) AS DECIMAL(10,2)) > 25, FALSE) AS high_salt,
           coalesce(TRY_CAST(CAST(sugars_100g AS VARCHAR) AS DECIMAL(10,2)) > 80, FALSE) AS high_sugars,
           coalesce(TRY_CAST(CAST(energy_kcal_100g AS VARCHAR) AS DECIMAL(10,2)) > 900, FALSE) AS high_energy
    FROM cleaned
)
SELECT code, last_modified_t, bool_or(high_salt) AS high_salt, bool_or(high_sugars) AS high_sugars,
       bool_or(high_energy) AS high_energy
FROM flagged WHERE high_salt OR high_sugars OR high_energy
GROUP BY code, last_modified_t
