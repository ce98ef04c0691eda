-- Twelve-month transitions of loan accounts between risk classes.
WITH loans AS (
    SELECT acct_id, rpt_prd_end_dt, coalesce(max(rsk_tp_id)::VARCHAR, 'unrated') AS risk_class,
        coalesce(max(balance::DECIMAL(18, 2)), 0) AS amount
    FROM account_universe
    WHERE lvl1_prod_dsc = 'loans'
    GROUP BY ALL
), cells AS (
    SELECT a.rpt_prd_end_dt AS start_period, a.risk_class AS from_class, coalesce(b.risk_class, 'gone') AS to_class,
        count(*) AS account_cnt, sum(a.amount)::DOUBLE AS start_balance
    FROM loans a
    LEFT JOIN loans b ON a.acct_id = b.acct_id AND b.rpt_prd_end_dt = last_day(a.rpt_prd_end_dt + INTERVAL 1 YEAR)
    WHERE date_diff('month', a.rpt_prd_end_dt, (SELECT max(rpt_prd_end_dt) FROM account_universe)) >= 12
    GROUP BY ALL
)
SELECT *, account_cnt / sum(account_cnt) OVER (PARTITION BY start_period, from_class) AS share FROM cells
