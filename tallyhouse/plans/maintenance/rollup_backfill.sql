-- The customer rollup at each month-end of 2024, against the twelve calendar months before.
WITH as_of_dates AS (
    SELECT last_day(make_date(2024, month_no, 1)) AS as_of FROM range(1, 13) numbers(month_no)
), tagged AS (
    SELECT uen, as_of, prod_nm, lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        rpt_prd_end_dt = as_of AS curr, balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM account_universe JOIN as_of_dates ON date_diff('month', rpt_prd_end_dt, as_of) BETWEEN 0 AND 12
    WHERE uen IS NOT NULL
)
SELECT uen, as_of AS rpt_prd_end_dt,
    coalesce(sum(usd) FILTER (curr AND dep), 0)::DOUBLE AS curr_dep_bal_usd,
    coalesce(sum(cad) FILTER (curr AND dep), 0)::DOUBLE AS curr_dep_bal_cad,
    coalesce(sum(usd) FILTER (curr AND crd), 0)::DOUBLE AS curr_crd_bal_usd,
    coalesce(sum(cad) FILTER (curr AND crd), 0)::DOUBLE AS curr_crd_bal_cad,
    coalesce(sum(usd) FILTER (NOT curr AND dep), 0)::DOUBLE AS prev_dep_bal_usd,
    coalesce(sum(cad) FILTER (NOT curr AND dep), 0)::DOUBLE AS prev_dep_bal_cad,
    coalesce(sum(usd) FILTER (NOT curr AND crd), 0)::DOUBLE AS prev_crd_bal_usd,
    coalesce(sum(cad) FILTER (NOT curr AND crd), 0)::DOUBLE AS prev_crd_bal_cad,
    count(DISTINCT prod_nm) FILTER (curr)::INT AS prd_curr_cnt,
    count(DISTINCT prod_nm) FILTER (NOT curr)::INT AS prd_prev_cnt,
    (curr_dep_bal_usd - prev_dep_bal_usd) / nullif(prev_dep_bal_usd, 0) AS dep_bal_yoy,
    (curr_crd_bal_usd - prev_crd_bal_usd) / nullif(prev_crd_bal_usd, 0) AS crd_bal_yoy,
    (prd_curr_cnt - prd_prev_cnt) / nullif(prd_prev_cnt, 0) AS prd_penetration
FROM tagged
GROUP BY uen, as_of
