-- Each 2024 date of a customer: balances against all of 2023, products against the same month of 2023.
WITH tagged AS (
    SELECT uen, try_cast(rpt_prd_end_date AS DATE) AS dated, month(dated) AS month_no, prod_nm,
        level_1_product_description = 'deposit' AS dep, level_1_product_description = 'loan' AS crd,
        balance::DECIMAL(18, 2) AS cad, cad * cad_to_us_exchange_rate::DECIMAL(20, 12) AS usd
    FROM borrower_balances
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_date AS DATE), '%Y-%m-%d') = rpt_prd_end_date
), this_year AS (
    SELECT uen, dated AS rpt_prd_end_date, month_no, list_sort(list_distinct(list(prod_nm))) AS prd_curr,
        sum(usd) FILTER (dep)::DOUBLE AS dep_bal_curr_usd, sum(cad) FILTER (dep)::DOUBLE AS dep_bal_curr_cad,
        sum(usd) FILTER (crd)::DOUBLE AS crd_bal_curr_usd, sum(cad) FILTER (crd)::DOUBLE AS crd_bal_curr_cad
    FROM tagged
    WHERE year(dated) = 2024
    GROUP BY uen, dated, month_no
), last_year AS (
    SELECT uen,
        sum(usd) FILTER (dep)::DOUBLE AS dep_bal_prev_usd, sum(cad) FILTER (dep)::DOUBLE AS dep_bal_prev_cad,
        sum(usd) FILTER (crd)::DOUBLE AS crd_bal_prev_usd, sum(cad) FILTER (crd)::DOUBLE AS crd_bal_prev_cad
    FROM tagged
    WHERE year(dated) = 2023
    GROUP BY uen
), held_last_year AS (
    SELECT uen, month_no, list_sort(list_distinct(list(prod_nm))) AS held
    FROM tagged
    WHERE year(dated) = 2023
    GROUP BY uen, month_no
)
SELECT uen, rpt_prd_end_date,
    dep_bal_curr_usd, dep_bal_curr_cad, dep_bal_prev_usd, dep_bal_prev_cad,
    (dep_bal_curr_usd - dep_bal_prev_usd) / nullif(dep_bal_prev_usd, 0) AS dep_bal_yoy,
    crd_bal_curr_usd, crd_bal_curr_cad, crd_bal_prev_usd, crd_bal_prev_cad,
    (crd_bal_curr_usd - crd_bal_prev_usd) / nullif(crd_bal_prev_usd, 0) AS crd_bal_yoy,
    prd_curr, coalesce(held, []) AS prd_prev,
    (len(prd_curr) - len(prd_prev)) / nullif(len(prd_prev), 0) AS prd_penetration
FROM this_year LEFT JOIN last_year USING (uen) LEFT JOIN held_last_year USING (uen, month_no)
