"""Approximate profiles stay within 5% of exact counts, and are exact when small."""

from __future__ import annotations

import os

import pytest

from larder.plans import jobs
from tests.compare import duck

EXACT_CARDINALITIES = """
-- standalone
SELECT count(DISTINCT code) FILTER (WHERE trim(code, ' ') <> '') AS distinct_codes,
       count(DISTINCT lower(trim(brands, ' '))) FILTER (WHERE lower(trim(brands, ' ')) <> '') AS distinct_brands,
       count(DISTINCT t // 86400 - CASE WHEN t % 86400 < 0 THEN 1 ELSE 0 END) AS distinct_edit_days,
       count(DISTINCT lower(trim(split_part(countries, ',', 1), ' ')))
           FILTER (WHERE lower(trim(split_part(countries, ',', 1), ' ')) <> '') AS distinct_first_countries
FROM (SELECT *, CASE WHEN regexp_full_match(trim(last_modified_t, ' '), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(last_modified_t, ' ') AS BIGINT) END AS t FROM product_feed)
"""

EXACT_BRANDS_PER_COUNTRY = """
SELECT c.country_code, count(DISTINCT b.brand_sk) AS brands
FROM silver s
JOIN country_lookup l ON lower(trim(split_part(s.countries_multi, ',', 1), ' ')) = l.spelling
JOIN dim_country c ON l.country_sk = c.country_sk
LEFT JOIN brand_lookup b ON s.brand_name = b.spelling
GROUP BY c.country_code
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_cardinalities_within_five_percent(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    got = jobs.approx_feed_cardinalities(spark, tables).first().asDict()
    cur = duck(tables).execute(EXACT_CARDINALITIES)
    exact = dict(zip([d[0] for d in cur.description], cur.fetchone()))
    for name, value in exact.items():
        assert abs(got[name] - value) <= 0.05 * value, (name, got[name], value)
