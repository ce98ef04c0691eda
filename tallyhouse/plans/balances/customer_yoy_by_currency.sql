-- Each customer period at the flat rate of 1.25, against the same month a year earlier.
WITH tagged AS (
    SELECT *, lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        balance::DECIMAL(18, 2) * if(ccy = 'USD', 1, 1.25) AS usd,
        balance::DECIMAL(18, 2) * if(ccy = 'CAD', 1, 0.8) AS cad
    FROM account_universe
    WHERE uen IS NOT NULL
), monthly AS (
    SELECT uen, rpt_prd_end_dt,
        sum(usd) FILTER (dep)::DOUBLE AS dep_usd, sum(cad) FILTER (dep)::DOUBLE AS dep_cad,
        sum(usd) FILTER (crd)::DOUBLE AS crd_usd, sum(cad) FILTER (crd)::DOUBLE AS crd_cad,
        sum(txn_vol::DECIMAL(18, 2)) FILTER (ccy = 'USD')::DOUBLE AS vol_usd,
        sum(txn_vol::DECIMAL(18, 2)) FILTER (ccy = 'CAD')::DOUBLE AS vol_cad,
        count(DISTINCT lvl1_prod_dsc) + count(DISTINCT lvl2_prod_dsc)
            + count(DISTINCT lvl3_prod_dsc) + count(DISTINCT lvl4_prod_dsc) AS levels
    FROM tagged
    GROUP BY ALL
)
SELECT c.uen, c.rpt_prd_end_dt,
    c.dep_usd AS dep_bal_curr_usd, c.dep_cad AS dep_bal_curr_cad,
    p.dep_usd AS dep_bal_prev_usd, p.dep_cad AS dep_bal_prev_cad,
    (c.dep_usd - p.dep_usd) / nullif(p.dep_usd, 0) * 100 AS dep_bal_yoy_change_usd,
    (c.dep_cad - p.dep_cad) / nullif(p.dep_cad, 0) * 100 AS dep_bal_yoy_change_cad,
    c.crd_usd AS crd_bal_curr_usd, c.crd_cad AS crd_bal_curr_cad,
    p.crd_usd AS crd_bal_prev_usd, p.crd_cad AS crd_bal_prev_cad,
    (c.crd_usd - p.crd_usd) / nullif(p.crd_usd, 0) * 100 AS crd_bal_yoy_change_usd,
    (c.crd_cad - p.crd_cad) / nullif(p.crd_cad, 0) * 100 AS crd_bal_yoy_change_cad,
    c.vol_usd AS inc_txn_vol_curr_usd, c.vol_cad AS inc_txn_vol_curr_cad,
    p.vol_usd AS inc_txn_vol_prev_usd, p.vol_cad AS inc_txn_vol_prev_cad,
    (c.vol_usd - p.vol_usd) / nullif(p.vol_usd, 0) * 100 AS inc_txn_vol_yoy_change_usd,
    (c.vol_cad - p.vol_cad) / nullif(p.vol_cad, 0) * 100 AS inc_txn_vol_yoy_change_cad,
    c.levels::INT AS prod_cnt, c.levels / 10 AS prod_pen
FROM monthly c
LEFT JOIN monthly p ON p.uen = c.uen AND date_diff('month', p.rpt_prd_end_dt, c.rpt_prd_end_dt) = 12
