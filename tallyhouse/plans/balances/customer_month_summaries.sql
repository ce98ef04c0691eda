-- Each customer's balances and products in every period.
WITH tagged AS (
    SELECT uen, rpt_prd_end_dt, prod_nm, lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM account_universe
    WHERE uen IS NOT NULL
)
SELECT uen, rpt_prd_end_dt,
    sum(usd) FILTER (dep)::DOUBLE AS dep_bal_usd, sum(cad) FILTER (dep)::DOUBLE AS dep_bal_cad,
    sum(usd) FILTER (crd)::DOUBLE AS crd_bal_usd, sum(cad) FILTER (crd)::DOUBLE AS crd_bal_cad,
    list_sort(list_distinct(list(prod_nm))) AS products
FROM tagged
GROUP BY uen, rpt_prd_end_dt
