-- Joint holders, confidence and lift of each ordered pair of products per period.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY rpt_prd_end_dt, prod_nm) AS holders,
        count(DISTINCT uen) OVER (PARTITION BY rpt_prd_end_dt) AS customers
    FROM (SELECT DISTINCT rpt_prd_end_dt, uen, prod_nm FROM account_universe)
    WHERE uen IS NOT NULL AND prod_nm IS NOT NULL
)
SELECT rpt_prd_end_dt, a.prod_nm AS prod_a, b.prod_nm AS prod_b, count(*) AS both_cnt,
    both_cnt / a.holders AS confidence, both_cnt * a.customers / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (rpt_prd_end_dt, uen)
WHERE a.prod_nm <> b.prod_nm
GROUP BY rpt_prd_end_dt, prod_a, prod_b, a.holders, b.holders, a.customers
