-- Each customer month as first and as last reported.
WITH cells AS (
    UNPIVOT (FROM op_acct_txn UNION ALL BY NAME FROM op_acct_txn_archive)
    ON COLUMNS('sum_credit_trans[0-9]+') INTO NAME column_nm VALUE amount
), reported AS (
    SELECT uen, last_day(try_cast(rpt_prd_end_dt AS DATE)) AS report_end,
        replace(column_nm, 'sum_credit_trans', '')::INT - 1 AS age, sum(amount::DECIMAL(18, 2))::DOUBLE AS volume
    FROM cells
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
    GROUP BY ALL
)
SELECT uen, last_day(report_end - to_months(age)) AS month_end, count(*)::INT AS report_cnt,
    arg_min(volume, report_end) AS first_volume, arg_max(volume, report_end) AS last_volume,
    max(report_end) AS last_report_end
FROM reported
GROUP BY ALL
