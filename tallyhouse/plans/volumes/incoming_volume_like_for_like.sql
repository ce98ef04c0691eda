-- Months 1 to 6 against the same months a year earlier, over the rows that have all twelve values.
WITH halves AS (
    SELECT uen, last_day(try_cast(rpt_prd_end_dt AS DATE)) AS month_end,
        sum_credit_trans1 + sum_credit_trans2 + sum_credit_trans3
            + sum_credit_trans4 + sum_credit_trans5 + sum_credit_trans6 AS recent,
        sum_credit_trans13 + sum_credit_trans14 + sum_credit_trans15
            + sum_credit_trans16 + sum_credit_trans17 + sum_credit_trans18 AS older,
        recent + older IS NOT NULL AS is_comparable
    FROM (SELECT uen, rpt_prd_end_dt, COLUMNS('sum_credit_trans[0-9]+')::DECIMAL(18, 2) FROM op_acct_txn)
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
), totals AS (
    SELECT uen, month_end, count(*) AS row_cnt, count(*) FILTER (is_comparable) AS compared_cnt,
        sum(recent) FILTER (is_comparable) AS recent, sum(older) FILTER (is_comparable) AS older
    FROM halves
    GROUP BY ALL
)
SELECT uen, month_end, row_cnt, compared_cnt, recent::DOUBLE AS volume, older::DOUBLE AS volume_prev,
    (recent - older) / nullif(older, 0) AS volume_yoy
FROM totals
