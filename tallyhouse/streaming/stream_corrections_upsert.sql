-- The standing correction of every account month once all corrections have arrived.
SELECT DISTINCT ON (acct_id, rpt_prd_end_dt)
    acct_id, rpt_prd_end_dt, correction_id, issued_ts, change_cd = 'D' AS is_deleted,
    if(is_deleted, NULL, uen) AS uen, if(is_deleted, NULL, lvl1_prod_dsc) AS lvl1_prod_dsc,
    if(is_deleted, NULL, ccy) AS ccy, if(is_deleted, NULL, balance) AS balance
FROM account_corrections
WHERE change_cd IN ('U', 'D')
ORDER BY issued_ts DESC, correction_id DESC
