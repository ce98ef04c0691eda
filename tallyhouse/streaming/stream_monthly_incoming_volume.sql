-- Monthly credits per customer once all postings have arrived.
WITH credits AS (
    SELECT DISTINCT ON (posting_id) uen, last_day(try_cast(value_dt AS DATE)) AS rpt_prd_end_dt,
        make_timestamp(epoch_us(posted_ts))::DATE AS posted_dt, amount::DECIMAL(18, 2) AS amount
    FROM postings
    WHERE uen IS NOT NULL AND txn_tp = 'CREDIT' AND strftime(try_cast(value_dt AS DATE), '%Y-%m-%d') = value_dt
)
SELECT uen, rpt_prd_end_dt, count(*) AS posting_cnt, coalesce(sum(amount), 0)::DOUBLE AS inc_trx_cad,
    inc_trx_cad * 0.75 AS inc_trx_usd, count(*) FILTER (posted_dt > rpt_prd_end_dt) AS backdated_cnt
FROM credits
GROUP BY uen, rpt_prd_end_dt
