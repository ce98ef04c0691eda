-- The snapshots after the newest usable correction of every account month.
WITH winners AS (
    SELECT DISTINCT ON (acct_id, rpt_prd_end_dt) *
    FROM account_corrections
    WHERE change_cd IN ('U', 'D')
    ORDER BY issued_ts DESC, correction_id DESC
)
SELECT acct_id, rpt_prd_end_dt, uen, lvl1_prod_dsc, ccy, balance, 'kept' AS origin
FROM account_universe ANTI JOIN winners USING (acct_id, rpt_prd_end_dt)
UNION ALL
SELECT acct_id, rpt_prd_end_dt, uen, lvl1_prod_dsc, ccy, balance,
    if(EXISTS (FROM account_universe a WHERE a.acct_id = w.acct_id AND a.rpt_prd_end_dt = w.rpt_prd_end_dt),
        'updated', 'inserted')
FROM winners w
WHERE change_cd = 'U'
