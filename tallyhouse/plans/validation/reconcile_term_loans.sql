-- Term loans per customer and month, by the snapshots and by the loan system.
WITH accounts AS (
    SELECT uen, rpt_prd_end_dt AS period_end, sum(balance::DECIMAL(18, 2)) AS total
    FROM account_universe
    WHERE uen IS NOT NULL AND ac_tp_cd = 'L'
    GROUP BY ALL
), loans AS (
    SELECT uen, last_day(try_cast(rpt_prd_end_dt AS DATE)) AS period_end,
        sum(DISTINCT balance_new_1::DECIMAL(18, 2)) AS total
    FROM term_loans
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
    GROUP BY ALL
)
SELECT uen, period_end AS rpt_prd_end_dt, a.total::DOUBLE AS account_bal, l.total::DOUBLE AS loan_bal,
    (a.total - l.total)::DOUBLE AS difference,
    CASE WHEN l.uen IS NULL THEN 'accounts_only' WHEN a.uen IS NULL THEN 'loans_only'
        WHEN a.total = l.total THEN 'match' WHEN a.total <> l.total THEN 'mismatch' ELSE 'no_amount' END AS status
FROM accounts a FULL JOIN loans l USING (uen, period_end)
