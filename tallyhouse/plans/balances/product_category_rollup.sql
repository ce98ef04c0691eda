-- Each customer's balances and products per category, at the as-of date and in the 365 days before it.
WITH terms AS (
    SELECT uen, coalesce(trim(lower(lvl1_prod_dsc), ' '), 'default_value') AS category, prod_nm,
        rpt_prd_end_dt = '2024-12-31' AS curr,
        balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM account_universe
    WHERE uen IS NOT NULL AND rpt_prd_end_dt BETWEEN '2024-01-01' AND '2024-12-31'
)
SELECT uen, category, DATE '2024-12-31' AS rpt_prd_end_dt,
    coalesce(sum(usd) FILTER (curr), 0)::DOUBLE AS curr_bal_usd,
    coalesce(sum(cad) FILTER (curr), 0)::DOUBLE AS curr_bal_cad,
    coalesce(sum(usd) FILTER (NOT curr), 0)::DOUBLE AS prev_bal_usd,
    coalesce(sum(cad) FILTER (NOT curr), 0)::DOUBLE AS prev_bal_cad,
    coalesce(list(DISTINCT prod_nm ORDER BY prod_nm) FILTER (curr AND prod_nm IS NOT NULL), []) AS prd_curr,
    coalesce(list(DISTINCT prod_nm ORDER BY prod_nm) FILTER (NOT curr AND prod_nm IS NOT NULL), []) AS prd_prev,
    (curr_bal_usd - prev_bal_usd) / nullif(prev_bal_usd, 0) AS bal_yoy,
    (len(prd_curr) - len(prd_prev)) / nullif(len(prd_prev), 0) AS prd_penetration
FROM terms
GROUP BY uen, category
