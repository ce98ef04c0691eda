-- Eighteen months of credits for every month from a customer's first credit to its last.
WITH monthly AS (
    SELECT uen, date_trunc('month', try_cast(value_dt AS DATE)) AS month_start, sum(amount::DECIMAL(18, 2)) AS total
    FROM (SELECT DISTINCT ON (posting_id) * FROM postings)
    WHERE uen IS NOT NULL AND txn_tp = 'CREDIT' AND strftime(try_cast(value_dt AS DATE), '%Y-%m-%d') = value_dt
    GROUP BY ALL
), calendar AS (
    SELECT uen, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM monthly
    GROUP BY uen
), series AS (
    SELECT uen, month_start,
        list_reverse(list(coalesce(total, 0)::DOUBLE) OVER (PARTITION BY uen ORDER BY month_start)) AS past
    FROM calendar LEFT JOIN monthly USING (uen, month_start)
)
SELECT uen, last_day(month_start) AS rpt_prd_end_dt,
    past[1] AS sum_credit_trans1, past[2] AS sum_credit_trans2, past[3] AS sum_credit_trans3,
    past[4] AS sum_credit_trans4, past[5] AS sum_credit_trans5, past[6] AS sum_credit_trans6,
    past[7] AS sum_credit_trans7, past[8] AS sum_credit_trans8, past[9] AS sum_credit_trans9,
    past[10] AS sum_credit_trans10, past[11] AS sum_credit_trans11, past[12] AS sum_credit_trans12,
    past[13] AS sum_credit_trans13, past[14] AS sum_credit_trans14, past[15] AS sum_credit_trans15,
    past[16] AS sum_credit_trans16, past[17] AS sum_credit_trans17, past[18] AS sum_credit_trans18
FROM series
