, entries AS (
    SELECT code, trim(e.entry, ' ') AS entry, e.place
    FROM (SELECT code, string_split(countries_multi, ',') AS l FROM silver WHERE countries_multi IS NOT NULL),
         LATERAL (SELECT unnest(l) AS entry, generate_subscripts(l, 1) AS place) e
),
labels AS (
    SELECT strip_accents(lower(trim(label, ' '))) AS label, country_code, country_name_fr
    FROM country_labels WHERE label IS NOT NULL AND country_code IS NOT NULL
),
names AS (
    SELECT country_code, min(country_name_fr) AS country_name_fr FROM labels GROUP BY country_code
),
links AS (
    SELECT e.code, l.country_code, bool_or(e.place = 1) AS is_first
    FROM entries e JOIN (SELECT DISTINCT label, country_code FROM labels) l ON strip_accents(lower(e.entry)) = l.label
    WHERE e.entry <> ''
    GROUP BY e.code, l.country_code
)
SELECT l.code, l.country_code, p.product_sk, n.country_name_fr, l.is_first
FROM links l JOIN dim_product p ON p.code = l.code JOIN names n ON n.country_code = l.country_code
