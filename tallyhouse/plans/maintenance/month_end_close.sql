-- The rows and customers that each table of the close of 2024-12-31 must have.
WITH written AS (
    SELECT DISTINCT 'customer_rolling_rollup' AS job, uen FROM account_universe WHERE uen IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'last_report_rollup', uen FROM account_universe WHERE uen IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'current_balances_by_currency', uen FROM account_universe WHERE rpt_prd_end_dt = DATE '2024-12-31'
    UNION ALL
    SELECT 'incoming_volume_wide', uen FROM op_acct_txn
    UNION ALL
    SELECT DISTINCT 'incoming_volume_monthly', uen
    FROM op_acct_txn
    WHERE uen IS NOT NULL AND rpt_prd_end_dt = '2024-12-31'
    UNION ALL
    SELECT 'product_adoption_lists', uen
    FROM borrower_balances
    GROUP BY uen,
        if(strftime(try_cast(rpt_prd_end_date AS DATE), '%Y-%m-%d') = rpt_prd_end_date, rpt_prd_end_date, NULL)
), jobs AS (
    SELECT unnest([
        'customer_rolling_rollup', 'last_report_rollup', 'current_balances_by_currency',
        'incoming_volume_wide', 'incoming_volume_monthly', 'product_adoption_lists'
    ]) AS job
)
SELECT jobs.job, DATE '2024-12-31' AS as_of, count(written.job) AS row_cnt, count(DISTINCT uen) AS customer_cnt
FROM jobs LEFT JOIN written ON written.job = jobs.job
GROUP BY jobs.job
