-- An unbroken monthly series per customer, with year-to-date totals against last year's.
WITH monthly AS (
    SELECT uen, date_trunc('month', try_cast(rpt_prd_end_dt AS DATE)) AS month_start,
        sum(sum_credit_trans1::DECIMAL(18, 2)) AS total, true AS has_rows
    FROM (FROM op_acct_txn UNION ALL BY NAME FROM op_acct_txn_archive)
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
    GROUP BY 1, 2
), calendar AS (
    SELECT uen, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM monthly
    GROUP BY uen
), series AS (
    SELECT uen, month_start, coalesce(has_rows, false) AS is_reported, coalesce(total, 0) AS volume,
        sum(volume) OVER (PARTITION BY uen, year(month_start) ORDER BY month_start) AS ytd
    FROM calendar LEFT JOIN monthly USING (uen, month_start)
)
SELECT c.uen, last_day(c.month_start) AS month_end, c.is_reported, c.volume::DOUBLE AS volume,
    c.ytd::DOUBLE AS ytd, p.ytd::DOUBLE AS ytd_prev, (c.ytd - p.ytd) / nullif(p.ytd, 0) AS ytd_yoy
FROM series c LEFT JOIN series p ON p.uen = c.uen AND p.month_start = c.month_start - INTERVAL 1 YEAR
