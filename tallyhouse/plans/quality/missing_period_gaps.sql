-- Runs of unreported months between two reported months of a customer.
WITH reported AS (
    SELECT uen, rpt_prd_end_dt AS period_end, count(DISTINCT acct_id) AS accounts FROM account_universe GROUP BY ALL
)
SELECT a.uen, last_day(a.period_end + 1) AS gap_start, b.period_end - day(b.period_end)::INT AS gap_end,
    (date_diff('month', a.period_end, b.period_end) - 1)::INT AS month_cnt,
    a.accounts AS accounts_before, b.accounts AS accounts_after
FROM reported a ASOF JOIN reported b ON a.uen = b.uen AND a.period_end < b.period_end
WHERE month_cnt > 0
