-- Every customer's balances at its latest date once all snapshot rows have arrived.
WITH latest AS (
    SELECT uen, rpt_prd_end_dt, lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM account_universe
    WHERE uen IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY uen ORDER BY rpt_prd_end_dt DESC) = 1
)
SELECT uen, rpt_prd_end_dt AS last_rpt_prd_end_dt, count(*) AS row_cnt,
    sum(usd) FILTER (dep)::DOUBLE AS dep_bal_usd, sum(cad) FILTER (dep)::DOUBLE AS dep_bal_cad,
    sum(usd) FILTER (crd)::DOUBLE AS crd_bal_usd, sum(cad) FILTER (crd)::DOUBLE AS crd_bal_cad,
    if(dep_bal_usd > 0 OR crd_bal_usd > 0, 1, 0) AS data_availability_indicator
FROM latest
GROUP BY uen, rpt_prd_end_dt
