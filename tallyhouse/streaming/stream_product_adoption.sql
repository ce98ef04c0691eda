-- The span of every holding once all snapshot rows have arrived.
SELECT uen, prod_nm, min(rpt_prd_end_dt) AS first_period, max(rpt_prd_end_dt) AS last_period,
    count(DISTINCT rpt_prd_end_dt)::INT AS period_cnt,
    period_cnt < date_diff('month', first_period, last_period) + 1 AS has_gap
FROM account_universe
WHERE uen IS NOT NULL AND prod_nm IS NOT NULL
GROUP BY uen, prod_nm
