-- The snapshots, and the older extract for the customer months that they lack.
WITH older AS (
    SELECT uen, last_day(try_cast(rpt_prd_end_date AS DATE)) AS rpt_prd_end_dt,
        CASE level_1_product_description WHEN 'deposit' THEN 'deposits' WHEN 'loan' THEN 'loans'
            ELSE level_1_product_description END AS lvl1_prod_dsc,
        prod_nm, balance, cad_to_us_exchange_rate
    FROM borrower_balances
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_date AS DATE), '%Y-%m-%d') = rpt_prd_end_date
)
SELECT uen, rpt_prd_end_dt, lvl1_prod_dsc, prod_nm, balance, exg_rate_val, 'current' AS origin
FROM account_universe
WHERE uen IS NOT NULL
UNION ALL
SELECT *, 'older' FROM older ANTI JOIN account_universe USING (uen, rpt_prd_end_dt)
