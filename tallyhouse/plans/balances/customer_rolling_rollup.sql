-- Every customer at 2024-12-31 against the 365 days before.
WITH tagged AS (
    SELECT uen, prod_nm, lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        rpt_prd_end_dt = DATE '2024-12-31' AS curr,
        rpt_prd_end_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-30' AS prev,
        balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM account_universe
    WHERE uen IS NOT NULL
), totals AS (
    SELECT uen,
        coalesce(sum(usd) FILTER (curr AND dep), 0) AS curr_dep_usd,
        coalesce(sum(cad) FILTER (curr AND dep), 0) AS curr_dep_cad,
        coalesce(sum(usd) FILTER (curr AND crd), 0) AS curr_crd_usd,
        coalesce(sum(cad) FILTER (curr AND crd), 0) AS curr_crd_cad,
        coalesce(sum(usd) FILTER (prev AND dep), 0) AS prev_dep_usd,
        coalesce(sum(cad) FILTER (prev AND dep), 0) AS prev_dep_cad,
        coalesce(sum(usd) FILTER (prev AND crd), 0) AS prev_crd_usd,
        coalesce(sum(cad) FILTER (prev AND crd), 0) AS prev_crd_cad,
        coalesce(list_sort(list_distinct(list(prod_nm) FILTER (curr))), []) AS prd_curr,
        coalesce(list_sort(list_distinct(list(prod_nm) FILTER (prev))), []) AS prd_prev
    FROM tagged
    GROUP BY uen
)
SELECT uen,
    curr_dep_usd::DOUBLE AS curr_dep_bal_usd, curr_dep_cad::DOUBLE AS curr_dep_bal_cad,
    curr_crd_usd::DOUBLE AS curr_crd_bal_usd, curr_crd_cad::DOUBLE AS curr_crd_bal_cad,
    (curr_dep_usd + curr_crd_usd > 0)::INT AS curr_bal_data_availability_indicator,
    prev_dep_usd::DOUBLE AS prev_dep_bal_usd, prev_dep_cad::DOUBLE AS prev_dep_bal_cad,
    prev_crd_usd::DOUBLE AS prev_crd_bal_usd, prev_crd_cad::DOUBLE AS prev_crd_bal_cad,
    (prev_dep_usd + prev_crd_usd > 0)::INT AS rolling_bal_data_availability_indicator,
    prd_curr, prd_prev, (len(prd_curr) > 0)::INT AS product_list_data_availability_indicator,
    (curr_dep_usd - prev_dep_usd) / nullif(prev_dep_usd, 0) AS dep_bal_yoy,
    (curr_crd_usd - prev_crd_usd) / nullif(prev_crd_usd, 0) AS crd_bal_yoy,
    (len(prd_curr) - len(prd_prev)) / nullif(len(prd_prev), 0) AS prd_penetration,
    DATE '2024-12-31' AS rpt_prd_end_dt
FROM totals
