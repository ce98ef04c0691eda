-- Deposits and credit as the rollups convert them, against their own currency's published rate.
WITH published AS (
    SELECT rpt_prd_end_dt, upper(trim(ccy, ' ')) AS currency,
        first(usd_rate ORDER BY rate_dt DESC, published_ts DESC, usd_rate DESC) AS usd_rate
    FROM (SELECT DISTINCT rpt_prd_end_dt FROM account_universe)
    JOIN fx_rates ON usd_rate > 0 AND rate_dt <= rpt_prd_end_dt
    GROUP BY ALL
), totals AS (
    SELECT rpt_prd_end_dt, upper(trim(ccy, ' ')) AS currency, count(*) AS row_cnt,
        sum(balance::DECIMAL(18, 2)) AS balance_total,
        sum(balance::DECIMAL(18, 2) * exg_rate_val::DECIMAL(20, 12)) AS usd_reported
    FROM account_universe
    WHERE uen IS NOT NULL AND lvl1_prod_dsc IN ('deposits', 'loans') AND balance * exg_rate_val IS NOT NULL
    GROUP BY ALL
)
SELECT rpt_prd_end_dt, currency AS ccy, row_cnt, balance_total::DOUBLE AS balance_total,
    usd_reported::DOUBLE AS usd_reported,
    (totals.balance_total * if(currency = 'USD', 1, usd_rate)::DECIMAL(20, 12))::DOUBLE AS usd_published,
    (totals.usd_reported - totals.balance_total * if(currency = 'USD', 1, usd_rate)::DECIMAL(20, 12))::DOUBLE
        AS overstatement
FROM totals LEFT JOIN published USING (rpt_prd_end_dt, currency)
