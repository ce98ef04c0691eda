-- Customer periods whose deposits by label and by account type differ.
WITH tagged AS (
    SELECT uen, rpt_prd_end_dt, coalesce(balance::DECIMAL(18, 2), 0) AS amount,
        (lvl1_prod_dsc = 'deposits') IS TRUE AS labelled, (ac_tp_cd IN ('D', 'T')) IS TRUE AS typed
    FROM account_universe
    WHERE uen IS NOT NULL
)
SELECT uen, rpt_prd_end_dt,
    sum(amount * labelled::INT)::DOUBLE AS by_label, sum(amount * typed::INT)::DOUBLE AS by_type,
    sum(amount * (labelled::INT - typed::INT))::DOUBLE AS difference,
    count(*) FILTER (labelled AND NOT typed) AS label_only_cnt,
    count(*) FILTER (typed AND NOT labelled) AS type_only_cnt
FROM tagged
GROUP BY uen, rpt_prd_end_dt
HAVING difference <> 0
