-- The customer totals rebuilt from all that each of three runs knows, where they differ from the run before.
WITH runs (run_no, cut_off) AS (
    VALUES (1, TIMESTAMPTZ '2025-01-10 00:00:00+00'), (2, TIMESTAMPTZ '2025-02-10 00:00:00+00'), (3, 'infinity')
), versions AS (
    SELECT acct_id, rpt_prd_end_dt, false AS is_correction, loaded_ts AS known_at, row_id AS id, 'U' AS change_cd,
        uen, lvl1_prod_dsc, balance
    FROM account_loads
    UNION ALL
    SELECT acct_id, rpt_prd_end_dt, true, issued_ts, correction_id, change_cd, uen, lvl1_prod_dsc, balance
    FROM account_corrections
    WHERE change_cd IN ('U', 'D')
), standing AS (
    FROM runs JOIN versions ON known_at < cut_off
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_no, acct_id, rpt_prd_end_dt ORDER BY is_correction DESC, known_at DESC, id DESC
    )
), totals AS (
    SELECT run_no, uen, rpt_prd_end_dt, count(*) AS accounts,
        sum(balance::DECIMAL(18, 2)) FILTER (lvl1_prod_dsc = 'deposits') AS deposits,
        sum(balance::DECIMAL(18, 2)) FILTER (lvl1_prod_dsc = 'loans') AS credit
    FROM standing
    WHERE change_cd = 'U' AND uen IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT run_no, uen, rpt_prd_end_dt, [coalesce(accounts, 0), coalesce(deposits, 0), coalesce(credit, 0)] AS figures
    FROM (SELECT DISTINCT uen, rpt_prd_end_dt, unnest([1, 2, 3]) AS run_no FROM totals)
    LEFT JOIN totals USING (run_no, uen, rpt_prd_end_dt)
)
SELECT run_no, uen, rpt_prd_end_dt, figures[1]::BIGINT AS account_cnt, figures[2]::DOUBLE AS dep_bal,
    figures[3]::DOUBLE AS crd_bal
FROM filled
QUALIFY figures != lag(figures, 1, [0, 0, 0]) OVER (PARTITION BY uen, rpt_prd_end_dt ORDER BY run_no)
