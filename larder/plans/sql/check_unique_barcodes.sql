SELECT code, CAST(count(*) AS BIGINT) AS occurrences FROM dim_product WHERE is_current GROUP BY code HAVING count(*) > 1
