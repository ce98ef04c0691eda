-- The change in USD deposits over 2024, split into volume and exchange-rate effects.
WITH rates AS (
    SELECT ccy,
        first(usd_rate ORDER BY rate_dt DESC, published_ts DESC, usd_rate DESC)
            FILTER (rate_dt <= DATE '2023-12-31') AS r0,
        first(usd_rate ORDER BY rate_dt DESC, published_ts DESC, usd_rate DESC)
            FILTER (rate_dt <= DATE '2024-12-31') AS r1
    FROM fx_rates
    WHERE usd_rate > 0 AND ccy <> 'USD'
    GROUP BY ccy
    UNION ALL SELECT 'USD', 1, 1
), positions AS (
    SELECT uen, ccy,
        coalesce(sum(balance::DECIMAL(18, 2)) FILTER (year(rpt_prd_end_dt) = 2023), 0) AS b0,
        coalesce(sum(balance::DECIMAL(18, 2)) FILTER (year(rpt_prd_end_dt) = 2024), 0) AS b1
    FROM account_universe
    WHERE uen IS NOT NULL AND lvl1_prod_dsc = 'deposits' AND rpt_prd_end_dt IN (DATE '2023-12-31', DATE '2024-12-31')
    GROUP BY ALL
)
SELECT uen, sum(b0 * r0) AS prev_usd, sum(b1 * r1) AS curr_usd,
    sum((b1 - b0) * r0) AS volume_effect, sum(b1 * (r1 - r0)) AS fx_effect
FROM positions JOIN rates USING (ccy)
WHERE r0 IS NOT NULL AND r1 IS NOT NULL
GROUP BY uen
