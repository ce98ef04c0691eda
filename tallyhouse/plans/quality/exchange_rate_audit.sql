-- The rows' own rates against each period's published CAD rate.
WITH published AS (
    SELECT rpt_prd_end_dt, first(usd_rate ORDER BY rate_dt DESC, published_ts DESC, usd_rate DESC) AS published_rate
    FROM (SELECT DISTINCT rpt_prd_end_dt FROM account_universe)
    JOIN fx_rates ON ccy = 'CAD' AND usd_rate > 0 AND rate_dt <= rpt_prd_end_dt
    GROUP BY ALL
)
SELECT rpt_prd_end_dt,
    CASE WHEN exg_rate_val IS NULL THEN 'missing' WHEN exg_rate_val <= 0 THEN 'not_positive'
        WHEN published_rate IS NULL THEN 'no_quote' WHEN exg_rate_val = published_rate THEN 'agrees'
        ELSE 'differs' END AS status,
    published_rate, count(*) AS row_cnt,
    sum(balance * exg_rate_val) AS usd_reported, sum(balance * published_rate) AS usd_expected
FROM account_universe LEFT JOIN published USING (rpt_prd_end_dt)
GROUP BY ALL
