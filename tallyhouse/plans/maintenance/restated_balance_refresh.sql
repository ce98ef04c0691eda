-- Customer totals rebuilt in full before and after the corrections, where they differ.
WITH winners AS (
    SELECT DISTINCT ON (acct_id, rpt_prd_end_dt) *
    FROM account_corrections
    WHERE change_cd IN ('U', 'D')
    ORDER BY issued_ts DESC, correction_id DESC
), both_states AS (
    SELECT 'old' AS side, uen, rpt_prd_end_dt, lvl1_prod_dsc, balance FROM account_universe
    UNION ALL
    SELECT 'new', uen, rpt_prd_end_dt, lvl1_prod_dsc, balance
    FROM account_universe ANTI JOIN winners USING (acct_id, rpt_prd_end_dt)
    UNION ALL
    SELECT 'new', uen, rpt_prd_end_dt, lvl1_prod_dsc, balance FROM winners WHERE change_cd = 'U'
)
SELECT uen, rpt_prd_end_dt,
    coalesce(sum(amount) FILTER (side = 'old' AND lvl1_prod_dsc = 'deposits'), 0)::DOUBLE AS old_dep_bal,
    coalesce(sum(amount) FILTER (side = 'new' AND lvl1_prod_dsc = 'deposits'), 0)::DOUBLE AS new_dep_bal,
    coalesce(sum(amount) FILTER (side = 'old' AND lvl1_prod_dsc = 'loans'), 0)::DOUBLE AS old_crd_bal,
    coalesce(sum(amount) FILTER (side = 'new' AND lvl1_prod_dsc = 'loans'), 0)::DOUBLE AS new_crd_bal
FROM (SELECT *, balance::DECIMAL(18, 2) AS amount FROM both_states WHERE uen IS NOT NULL)
GROUP BY uen, rpt_prd_end_dt
HAVING old_dep_bal <> new_dep_bal OR old_crd_bal <> new_crd_bal
