-- The period text of the monthly sources by status.
WITH texts AS (
    SELECT 'borrower_balances' AS table_name, uen, rpt_prd_end_date AS written FROM borrower_balances
    UNION ALL SELECT 'op_acct_txn', uen, rpt_prd_end_dt FROM op_acct_txn
    UNION ALL SELECT 'op_acct_txn_archive', uen, rpt_prd_end_dt FROM op_acct_txn_archive
    UNION ALL SELECT 'term_loans', uen, rpt_prd_end_dt FROM term_loans
), parsed AS (
    SELECT *, if(strftime(try_cast(written AS DATE), '%Y-%m-%d') = written, try_cast(written AS DATE), NULL) AS dated
    FROM texts
)
SELECT table_name,
    CASE WHEN trim(coalesce(written, ''), ' ') = '' THEN 'missing' WHEN dated IS NULL THEN 'malformed'
        WHEN day(dated + 1) = 1 THEN 'month_end' ELSE 'off_cycle' END AS status,
    count(*) AS row_cnt, count(DISTINCT uen) AS customer_cnt, min(dated) AS first_dt, max(dated) AS last_dt
FROM parsed
GROUP BY ALL
