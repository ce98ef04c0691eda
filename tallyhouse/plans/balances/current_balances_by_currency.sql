-- Non-revolving CAD and USD balances at 2024-12-31, in both currencies.
WITH tagged AS (
    SELECT uen,
        lvl1_prod_dsc LIKE '%deposits%' AND lvl2_prod_dsc NOT ILIKE '%revolving%' AS dep,
        lvl1_prod_dsc LIKE '%loans%' AND lvl2_prod_dsc NOT ILIKE '%revolving%' AS crd,
        CASE ccy WHEN 'USD' THEN balance WHEN 'CAD' THEN balance * exg_rate_val END AS usd,
        CASE ccy WHEN 'CAD' THEN balance WHEN 'USD' THEN balance / nullif(exg_rate_val, 0) END AS cad
    FROM account_universe
    WHERE rpt_prd_end_dt = DATE '2024-12-31'
)
SELECT uen,
    sum(usd) FILTER (dep) AS curr_dep_bal_usd, sum(cad) FILTER (dep) AS curr_dep_bal_cad,
    sum(usd) FILTER (crd) AS curr_crd_bal_usd, sum(cad) FILTER (crd) AS curr_crd_bal_cad
FROM tagged
GROUP BY uen
