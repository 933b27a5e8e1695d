, named AS (
    SELECT category_sk, category_code, left(category_code, instr(category_code, ':')) AS prefix, substr(category_code, instr(category_code, ':') + 1) AS name
    FROM dim_category
),
own AS (
    SELECT n.category_sk, count(p.product_sk) AS own_products
    FROM named n LEFT JOIN dim_product p ON p.primary_category_sk = n.category_sk GROUP BY n.category_sk
),
above AS (
    SELECT c.category_sk, a.category_sk AS ancestor_sk, length(a.name) AS width
    FROM named c JOIN named a ON a.prefix = c.prefix AND ends_with(c.name, '-' || a.name)
)
SELECT n.category_sk, n.category_code,
       (SELECT arg_max(ancestor_sk, width) FROM above a WHERE a.category_sk = n.category_sk) AS parent_category_sk,
       CAST((SELECT count(*) FROM above a WHERE a.category_sk = n.category_sk) AS INTEGER) AS level,
       own_products,
       CAST(own_products + coalesce((SELECT sum(o.own_products) FROM above a JOIN own o USING (category_sk) WHERE a.ancestor_sk = n.category_sk), 0) AS BIGINT) AS products
FROM named n JOIN own USING (category_sk)
