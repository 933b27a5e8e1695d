, chosen AS (
    SELECT field, member FROM dashboard_selection
    WHERE selection = 'top_brands_default' AND member IS NOT NULL
)
, sliced AS (SELECT k.* FROM all_kpi k
WHERE (NOT EXISTS (SELECT 1 FROM chosen WHERE field = 'brand')
       OR EXISTS (SELECT 1 FROM chosen WHERE field = 'brand'
                  AND strip_accents(lower(member)) = strip_accents(lower(k.brand_name))))
  AND (NOT EXISTS (SELECT 1 FROM chosen WHERE field = 'country')
       OR EXISTS (SELECT 1 FROM chosen WHERE field = 'country'
                  AND strip_accents(lower(member)) = strip_accents(lower(k.country))))
  AND (NOT EXISTS (SELECT 1 FROM chosen WHERE field = 'year')
       OR EXISTS (SELECT 1 FROM chosen WHERE field = 'year' AND member = CAST(k.year AS VARCHAR)))
)
SELECT brand_name, total, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank
FROM (SELECT brand_name, CAST(sum(total_brand_products) AS BIGINT) AS total
      FROM sliced GROUP BY brand_name)
