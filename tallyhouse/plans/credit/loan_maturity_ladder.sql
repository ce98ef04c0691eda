-- Loans by band of remaining term.
WITH loans AS (
    SELECT *, coalesce(ac_maturity_dt, maturity_dt) - rpt_prd_end_dt AS days_left
    FROM account_universe
    WHERE lvl1_prod_dsc = 'loans'
)
SELECT rpt_prd_end_dt, ccy, int_rate_tp,
    CASE WHEN days_left > 1825 THEN 'over_5y' WHEN days_left > 365 THEN 'to_5y' WHEN days_left > 90 THEN 'to_1y'
        WHEN days_left >= 0 THEN 'to_3m' WHEN days_left < 0 THEN 'overdue' ELSE 'undated' END AS band,
    count(DISTINCT acct_id) AS account_cnt, sum(balance::DECIMAL(18, 2))::DOUBLE AS balance_total
FROM loans
GROUP BY ALL
