-- Months more than three times above or below the median of the twelve before.
WITH monthly AS (
    SELECT uen, last_day(try_cast(rpt_prd_end_dt AS DATE)) AS month_end,
        (sum(sum_credit_trans1::DECIMAL(18, 2)) * 100)::BIGINT AS cents
    FROM op_acct_txn
    WHERE uen IS NOT NULL AND sum_credit_trans1 IS NOT NULL
        AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
    GROUP BY ALL
), judged AS (
    SELECT uen, c.month_end, c.cents, median(p.cents) AS usual, count(*)::INT AS history_cnt
    FROM monthly c JOIN monthly p USING (uen)
    WHERE date_diff('month', p.month_end, c.month_end) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT uen, month_end, cents / 100 AS volume, usual / 100 AS median_volume, history_cnt,
    if(cents > usual, 'spike', 'drop') AS direction
FROM judged
WHERE history_cnt >= 6 AND usual > 0 AND (cents > 3 * usual OR 3 * cents < usual)
