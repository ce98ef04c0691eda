-- The customer rollup over the snapshots as corrected, each correction completed with a product name and a rate.
WITH winners AS (
    FROM account_corrections
    WHERE change_cd IN ('U', 'D')
    QUALIFY 1 = row_number() OVER (PARTITION BY acct_id, rpt_prd_end_dt ORDER BY issued_ts DESC, correction_id DESC)
), usual_rates AS (
    SELECT rpt_prd_end_dt, exg_rate_val
    FROM account_universe
    WHERE exg_rate_val IS NOT NULL
    GROUP BY rpt_prd_end_dt, exg_rate_val
    QUALIFY 1 = row_number() OVER (PARTITION BY rpt_prd_end_dt ORDER BY count(*) DESC, exg_rate_val DESC)
), corrected AS (
    SELECT uen, rpt_prd_end_dt, lvl1_prod_dsc, balance, exg_rate_val, prod_nm
    FROM account_universe ANTI JOIN winners USING (acct_id, rpt_prd_end_dt)
    UNION ALL
    SELECT uen, rpt_prd_end_dt, lvl1_prod_dsc, balance, exg_rate_val, (
        SELECT first(a.prod_nm ORDER BY a.rpt_prd_end_dt DESC, a.prod_nm DESC)
        FROM account_universe a
        WHERE a.acct_id = w.acct_id AND a.rpt_prd_end_dt <= w.rpt_prd_end_dt AND a.prod_nm IS NOT NULL
    )
    FROM winners w LEFT JOIN usual_rates USING (rpt_prd_end_dt)
    WHERE change_cd = 'U'
), terms AS (
    SELECT uen, prod_nm, rpt_prd_end_dt = '2024-12-31' AS curr,
        rpt_prd_end_dt BETWEEN '2024-01-01' AND '2024-12-30' AS prev,
        lvl1_prod_dsc = 'deposits' AS dep, lvl1_prod_dsc = 'loans' AS crd,
        balance::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM corrected
    WHERE uen IS NOT NULL
)
SELECT uen,
    coalesce(sum(usd) FILTER (curr AND dep), 0)::DOUBLE AS curr_dep_bal_usd,
    coalesce(sum(cad) FILTER (curr AND dep), 0)::DOUBLE AS curr_dep_bal_cad,
    coalesce(sum(usd) FILTER (curr AND crd), 0)::DOUBLE AS curr_crd_bal_usd,
    coalesce(sum(cad) FILTER (curr AND crd), 0)::DOUBLE AS curr_crd_bal_cad,
    coalesce(sum(usd) FILTER (prev AND dep), 0)::DOUBLE AS prev_dep_bal_usd,
    coalesce(sum(cad) FILTER (prev AND dep), 0)::DOUBLE AS prev_dep_bal_cad,
    coalesce(sum(usd) FILTER (prev AND crd), 0)::DOUBLE AS prev_crd_bal_usd,
    coalesce(sum(cad) FILTER (prev AND crd), 0)::DOUBLE AS prev_crd_bal_cad,
    coalesce(list(DISTINCT prod_nm ORDER BY prod_nm) FILTER (curr AND prod_nm IS NOT NULL), []) AS prd_curr,
    coalesce(list(DISTINCT prod_nm ORDER BY prod_nm) FILTER (prev AND prod_nm IS NOT NULL), []) AS prd_prev,
    (curr_dep_bal_usd - prev_dep_bal_usd) / nullif(prev_dep_bal_usd, 0) AS dep_bal_yoy,
    (curr_crd_bal_usd - prev_crd_bal_usd) / nullif(prev_crd_bal_usd, 0) AS crd_bal_yoy
FROM terms
GROUP BY uen
