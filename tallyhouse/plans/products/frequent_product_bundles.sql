-- Product sets held by at least 3 customers and 1% of them on 2024-12-31, grown one product at a time.
WITH RECURSIVE held AS (
    SELECT DISTINCT uen, lvl3_prod_dsc AS product
    FROM account_universe
    WHERE rpt_prd_end_dt = DATE '2024-12-31' AND uen IS NOT NULL AND lvl3_prod_dsc IS NOT NULL
), singles AS (
    SELECT product, list(uen) AS holders, (SELECT count(DISTINCT uen) FROM held) AS customers FROM held GROUP BY product
), bundles AS (
    SELECT [product] AS products, holders, customers FROM singles WHERE len(holders) >= greatest(3, customers / 100)
    UNION ALL
    SELECT list_append(b.products, s.product), list_intersect(b.holders, s.holders) AS shared, b.customers
    FROM bundles b JOIN singles s ON s.product > b.products[-1]
    WHERE len(shared) >= greatest(3, b.customers / 100)
)
SELECT products, len(products)::INT AS product_cnt, len(holders) AS holder_cnt, holder_cnt / customers AS support
FROM bundles
