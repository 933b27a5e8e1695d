, entries AS (
    SELECT code, e.spelling, e.pos
    FROM (
        SELECT code, list_filter(list_transform(string_split(countries_multi, ','), lambda x: lower(trim(x, ' '))), lambda x: x <> '') AS l
        FROM silver
    ), LATERAL (SELECT unnest(l) AS spelling, generate_subscripts(l, 1) AS pos) e
),
mapped AS (
    SELECT code, pos, min(spelling) OVER (PARTITION BY strip_accents(lower(spelling))) AS member
    FROM entries
)
SELECT member AS country_label, CAST(count(DISTINCT code) AS BIGINT) AS products,
       CAST(count(DISTINCT code) FILTER (WHERE pos = 1) AS BIGINT) AS first_listed
FROM mapped GROUP BY member
