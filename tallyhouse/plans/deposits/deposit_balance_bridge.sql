-- From each month's opening deposits to its closing deposits, per currency.
WITH positions AS (
    SELECT acct_id, ccy, rpt_prd_end_dt AS period_end, coalesce(sum(balance::DECIMAL(18, 2)), 0) AS amount
    FROM account_universe
    WHERE lvl1_prod_dsc = 'deposits'
    GROUP BY ALL
), paired AS (
    SELECT coalesce(b.period_end, last_day(a.period_end + 1)) AS rpt_prd_end_dt, coalesce(a.ccy, b.ccy) AS ccy,
        a.amount AS earlier, b.amount AS later
    FROM positions a FULL JOIN positions b
        ON a.acct_id = b.acct_id AND a.ccy IS NOT DISTINCT FROM b.ccy AND b.period_end = last_day(a.period_end + 1)
)
SELECT rpt_prd_end_dt, ccy,
    coalesce(sum(earlier), 0)::DOUBLE AS opening,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::DOUBLE AS appeared,
    coalesce(sum(earlier) FILTER (later IS NULL), 0)::DOUBLE AS vanished,
    coalesce(sum(later - earlier) FILTER (later > earlier), 0)::DOUBLE AS increase,
    coalesce(sum(earlier - later) FILTER (later < earlier), 0)::DOUBLE AS decrease,
    coalesce(sum(later), 0)::DOUBLE AS closing
FROM paired
WHERE rpt_prd_end_dt > (SELECT min(period_end) FROM positions)
    AND rpt_prd_end_dt <= (SELECT max(period_end) FROM positions)
GROUP BY ALL
