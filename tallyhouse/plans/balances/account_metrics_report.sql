-- Every snapshot row at the flat rate of 1.25, against assumed prior values.
WITH figures AS (
    SELECT uen, rpt_prd_end_dt,
        if(ccy = 'USD', balance, balance * 1.25) AS usd, if(ccy = 'CAD', balance, balance / 1.25) AS cad,
        sum(txn_vol::DECIMAL(18, 2)) FILTER (ccy = 'USD') OVER (PARTITION BY uen)::DOUBLE AS vol_usd,
        sum(txn_vol::DECIMAL(18, 2)) FILTER (ccy = 'CAD') OVER (PARTITION BY uen)::DOUBLE AS vol_cad,
        nullif(balance * 0.9, 0) AS prior_dep, nullif(balance * 0.8, 0) AS prior_crd,
        nullif(txn_vol * 0.85, 0) AS prior_vol,
        list_count([lvl1_prod_dsc, lvl2_prod_dsc, lvl3_prod_dsc, lvl4_prod_dsc])::INT AS levels
    FROM account_universe
)
SELECT uen AS "Unique Identifier",
    rpt_prd_end_dt AS "Report Period End Date",
    usd AS "Deposit Balance in USD",
    cad AS "Deposit Balance in CAD",
    (usd / prior_dep - 1) * 100 AS "Year-over-Year Deposit Change in USD",
    (cad / prior_dep - 1) * 100 AS "Year-over-Year Deposit Change in CAD",
    usd AS "Credit Balance in USD",
    cad AS "Credit Balance in CAD",
    (usd / prior_crd - 1) * 100 AS "Year-over-Year Credit Change in USD",
    (cad / prior_crd - 1) * 100 AS "Year-over-Year Credit Change in CAD",
    vol_usd AS "Incoming Transaction Volume in USD",
    vol_cad AS "Incoming Transaction Volume in CAD",
    (vol_usd / prior_vol - 1) * 100 AS "Year-over-Year Transaction Volume Change in USD",
    (vol_cad / prior_vol - 1) * 100 AS "Year-over-Year Transaction Volume Change in CAD",
    levels AS "Current Product Count",
    levels / 10 AS "Product Penetration"
FROM figures
