-- Balances of every currency at each period's last published rates.
WITH rates AS (
    SELECT rpt_prd_end_dt, upper(trim(ccy, ' ')) AS currency, usd_rate
    FROM (SELECT DISTINCT rpt_prd_end_dt FROM account_universe)
    JOIN fx_rates ON rate_dt <= rpt_prd_end_dt AND usd_rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY rpt_prd_end_dt, currency ORDER BY rate_dt DESC, published_ts DESC, usd_rate DESC
    ) = 1
), rated AS (
    SELECT *, if(currency = 'USD', 1, usd_rate) AS rate
    FROM (SELECT *, upper(trim(ccy, ' ')) AS currency FROM account_universe WHERE uen IS NOT NULL)
    LEFT JOIN rates USING (rpt_prd_end_dt, currency)
), totals AS (
    SELECT uen, rpt_prd_end_dt, lvl1_prod_dsc, sum(balance * rate) AS bal_usd,
        count(balance) FILTER (rate IS NULL) AS unconverted_cnt
    FROM rated
    GROUP BY ALL
)
SELECT uen, rpt_prd_end_dt, lvl1_prod_dsc, bal_usd, bal_usd / usd_rate AS bal_cad, unconverted_cnt
FROM totals LEFT JOIN (FROM rates WHERE currency = 'CAD') USING (rpt_prd_end_dt)
