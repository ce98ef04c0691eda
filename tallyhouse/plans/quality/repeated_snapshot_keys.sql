-- Account months with more than one row, compared over all columns.
WITH versions AS (
    SELECT acct_id, rpt_prd_end_dt, count(*) AS version_cnt FROM (SELECT DISTINCT * FROM account_universe) GROUP BY ALL
)
SELECT acct_id, rpt_prd_end_dt, count(*) AS row_cnt, version_cnt, if(version_cnt = 1, 'copy', 'conflict') AS kind,
    min(balance) AS min_balance, max(balance) AS max_balance, sum(balance::DECIMAL(18, 2))::DOUBLE AS balance_sum
FROM account_universe JOIN versions USING (acct_id, rpt_prd_end_dt)
GROUP BY ALL
HAVING count(*) > 1
