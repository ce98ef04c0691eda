-- Every customer at its own latest date, against the 365 days that end with it.
WITH latest AS (
    SELECT uen, max(rpt_prd_end_dt) AS last_rpt_prd_end_dt FROM account_universe GROUP BY uen
), tagged AS (
    SELECT uen, last_rpt_prd_end_dt, prod_nm, lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        rpt_prd_end_dt = last_rpt_prd_end_dt AS is_last,
        balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM account_universe JOIN latest USING (uen)
    WHERE last_rpt_prd_end_dt - rpt_prd_end_dt <= 364
)
SELECT uen,
    sum(usd) FILTER (is_last AND dep)::DOUBLE AS dep_bal_usd, sum(cad) FILTER (is_last AND dep)::DOUBLE AS dep_bal_cad,
    sum(usd) FILTER (is_last AND crd)::DOUBLE AS crd_bal_usd, sum(cad) FILTER (is_last AND crd)::DOUBLE AS crd_bal_cad,
    sum(usd) FILTER (dep)::DOUBLE AS rolling_dep_bal_usd, sum(cad) FILTER (dep)::DOUBLE AS rolling_dep_bal_cad,
    sum(usd) FILTER (crd)::DOUBLE AS rolling_crd_bal_usd, sum(cad) FILTER (crd)::DOUBLE AS rolling_crd_bal_cad,
    list_sort(list_distinct(list(prod_nm))) AS rolling_prd_list,
    last_rpt_prd_end_dt,
    (dep_bal_usd - rolling_dep_bal_usd) / nullif(rolling_dep_bal_usd, 0) AS dep_bal_yoy,
    (crd_bal_usd - rolling_crd_bal_usd) / nullif(rolling_crd_bal_usd, 0) AS crd_bal_yoy,
    if(dep_bal_usd > 0 OR crd_bal_usd > 0, 1, 0) AS data_availability_indicator
FROM tagged
GROUP BY uen, last_rpt_prd_end_dt
