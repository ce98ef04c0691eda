-- The incoming volume of 2024, across the wide columns of 2024-12-31 and down the monthly rows.
WITH dated AS (
    SELECT uen, try_cast(rpt_prd_end_dt AS DATE) AS period_end,
        [*COLUMNS('sum_credit_trans[0-9]+')]::DECIMAL(18, 2)[] AS volumes
    FROM op_acct_txn
    WHERE strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
), across AS (
    SELECT uen, coalesce(sum(list_sum(volumes[1:12])), 0) AS total
    FROM dated
    WHERE period_end = DATE '2024-12-31'
    GROUP BY uen
), down AS (
    SELECT uen, coalesce(sum(volumes[1]), 0) AS total, count(DISTINCT month(period_end))::INT AS month_cnt
    FROM dated
    WHERE year(period_end) = 2024
    GROUP BY uen
)
SELECT uen, across.total::DOUBLE AS wide_total, down.total::DOUBLE AS monthly_total,
    (across.total - down.total)::DOUBLE AS difference, month_cnt,
    CASE WHEN difference = 0 THEN 'match' WHEN month_cnt < 12 THEN 'months_missing' ELSE 'mismatch' END AS status
FROM across JOIN down USING (uen)
