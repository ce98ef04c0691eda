-- Daily totals once all postings have arrived, each at the CAD rate known when it was booked.
WITH rates AS (
    SELECT published_ts, first(usd_rate ORDER BY rate_dt DESC, usd_rate DESC) AS rate
    FROM fx_rates
    WHERE ccy = 'CAD' AND usd_rate > 0
    GROUP BY published_ts
)
SELECT make_timestamp(epoch_us(posted_ts))::DATE AS posted_dt, txn_tp,
    count(*) AS posting_cnt, count(*) - count(rate) AS no_rate_cnt,
    sum(amount::DECIMAL(18, 2))::DOUBLE AS amount_cad, sum(amount * rate) AS amount_usd
FROM (SELECT DISTINCT ON (posting_id) * FROM postings) ASOF LEFT JOIN rates ON posted_ts >= published_ts
GROUP BY ALL
