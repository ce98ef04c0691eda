-- Each month's credits by the number of days after its end on which they were booked.
WITH credits AS (
    SELECT DISTINCT ON (posting_id) last_day(try_cast(value_dt AS DATE)) AS month_end,
        make_timestamp(epoch_us(posted_ts))::DATE AS posted_dt, amount::DECIMAL(18, 2) AS amount
    FROM postings
    WHERE uen IS NOT NULL AND txn_tp = 'CREDIT' AND strftime(try_cast(value_dt AS DATE), '%Y-%m-%d') = value_dt
), daily AS (
    SELECT month_end, greatest(posted_dt - month_end, 0)::INT AS days_late, count(*) AS posting_cnt,
        coalesce(sum(amount), 0) AS amount
    FROM credits
    GROUP BY ALL
)
SELECT month_end, days_late, posting_cnt, amount::DOUBLE AS volume,
    sum(amount) OVER (PARTITION BY month_end ORDER BY days_late)
        / nullif(sum(amount) OVER (PARTITION BY month_end), 0) AS known_share
FROM daily
