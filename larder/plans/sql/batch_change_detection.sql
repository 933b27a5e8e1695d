-- with: batch
, compared AS (
    SELECT b.code, s.code IS NOT NULL AS stored,
           list_filter([
               CASE WHEN b.product_name IS DISTINCT FROM s.product_name THEN 'product_name' END,
               CASE WHEN b.countries_multi IS DISTINCT FROM s.countries_multi THEN 'countries_multi' END,
               CASE WHEN strip_accents(lower(b.brand_name)) IS DISTINCT FROM strip_accents(lower(s.brand_name)) THEN 'brand_name' END,
               CASE WHEN strip_accents(lower(b.category_code)) IS DISTINCT FROM strip_accents(lower(s.category_code)) THEN 'category_code' END
           ], lambda x: x IS NOT NULL) AS fields,
           b.last_modified_t > s.last_modified_t AS newer
    FROM batch_silver b LEFT JOIN silver s ON b.code = s.code
)
SELECT code,
       CASE WHEN NOT stored THEN 'new' WHEN len(fields) > 0 THEN 'changed' ELSE 'unchanged' END AS change_type,
       CASE WHEN stored THEN fields ELSE []::VARCHAR[] END AS changed_fields,
       CASE WHEN stored THEN newer END AS batch_newer
FROM compared
