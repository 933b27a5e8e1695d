SELECT brand_name, total_produits, nb_bons_scores,
       ((20000 * nb_bons_scores + total_produits) // (2 * total_produits)) / 100.0 AS proportion_A_B
FROM (
    SELECT brand_name, CAST(count(*) AS BIGINT) AS total_produits,
           CAST(sum(is_healthy_score) AS BIGINT) AS nb_bons_scores
    FROM all_kpi GROUP BY brand_name
)
WHERE total_produits > 5
ORDER BY proportion_A_B DESC, brand_name ASC
LIMIT 10
