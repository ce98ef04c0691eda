-- Each source system's monthly load against the median of its loads in the five months before.
WITH loads AS (
    SELECT src_stm_cd, rpt_prd_end_dt, count(*) AS row_cnt, count(*) - count(uen) AS no_customer_cnt,
        count(*) - count(balance) AS no_balance_cnt, count(*) - count(exg_rate_val) AS no_rate_cnt,
        sum(balance::DECIMAL(18, 2))::DOUBLE AS balance_total
    FROM account_loads
    GROUP BY ALL
), expected AS (
    SELECT src_stm_cd, last_day(unnest(generate_series(
        date_trunc('month', min(rpt_prd_end_dt)), (SELECT max(rpt_prd_end_dt) FROM loads), INTERVAL 1 MONTH
    ))) AS rpt_prd_end_dt
    FROM loads
    GROUP BY src_stm_cd
), compared AS (
    SELECT e.*, l.* EXCLUDE (src_stm_cd, rpt_prd_end_dt),
        quantile_disc(row_cnt, 0.5) OVER recently AS low, -quantile_disc(-row_cnt, 0.5) OVER recently AS high
    FROM expected e
    LEFT JOIN loads l ON e.src_stm_cd IS NOT DISTINCT FROM l.src_stm_cd AND e.rpt_prd_end_dt = l.rpt_prd_end_dt
    WINDOW recently AS (PARTITION BY e.src_stm_cd ORDER BY e.rpt_prd_end_dt ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT src_stm_cd, rpt_prd_end_dt,
    CASE WHEN compared.row_cnt IS NULL THEN 'missing' WHEN low IS NULL THEN 'no_history'
        WHEN low - compared.row_cnt > greatest(low / 10, 2 * sqrt(low)) THEN 'too_few'
        WHEN compared.row_cnt - high > greatest(high / 10, 2 * sqrt(high)) THEN 'too_many' ELSE 'ok' END AS status,
    (low + high) / 2 AS usual_row_cnt, coalesce(COLUMNS('_cnt$'), 0), balance_total
FROM compared
