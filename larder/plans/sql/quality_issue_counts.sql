, rules AS (
    SELECT * FROM (VALUES ('missing_name'), ('missing_nutriscore'), ('missing_brand'),
                          ('high_salt'), ('high_sugars'), ('high_energy')) AS r(rule)
),
counted AS (
    SELECT r.rule, CAST(count(f.fact_sk) AS BIGINT) AS products
    FROM rules r LEFT JOIN fact f ON position('"' || r.rule || '"' IN f.quality_issues_json) > 0
    GROUP BY r.rule
)
SELECT rule, products, ((20000 * products + n) // (2 * n)) / 100.0 AS share_pct
FROM counted, (SELECT count(*) AS n FROM fact)
