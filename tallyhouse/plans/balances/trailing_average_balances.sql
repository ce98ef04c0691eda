-- Averages over the reported months among the last twelve, and among the twelve before.
WITH monthly AS (
    SELECT uen, rpt_prd_end_dt,
        coalesce(sum(balance::DECIMAL(18, 2)) FILTER (lvl1_prod_dsc = 'deposits'), 0) AS dep,
        coalesce(sum(balance::DECIMAL(18, 2)) FILTER (lvl1_prod_dsc = 'loans'), 0) AS crd
    FROM account_universe
    WHERE uen IS NOT NULL
    GROUP BY ALL
), past AS (
    SELECT uen, c.rpt_prd_end_dt, p.dep, p.crd, date_diff('month', p.rpt_prd_end_dt, c.rpt_prd_end_dt) AS age
    FROM monthly c JOIN monthly p USING (uen)
    WHERE age BETWEEN 0 AND 23
)
SELECT uen, rpt_prd_end_dt, count(*) FILTER (age < 12)::INT AS month_cnt,
    avg(dep) FILTER (age < 12) AS dep_avg, avg(dep) FILTER (age >= 12) AS dep_avg_prev,
    (dep_avg - dep_avg_prev) / nullif(dep_avg_prev, 0) AS dep_yoy,
    avg(crd) FILTER (age < 12) AS crd_avg, avg(crd) FILTER (age >= 12) AS crd_avg_prev,
    (crd_avg - crd_avg_prev) / nullif(crd_avg_prev, 0) AS crd_yoy
FROM past
GROUP BY uen, rpt_prd_end_dt
