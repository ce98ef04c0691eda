-- Active and lapsed customers in every month of the table's span.
WITH calendar AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(rpt_prd_end_dt)), max(rpt_prd_end_dt), INTERVAL 1 MONTH
    ))) AS period_end
    FROM account_universe
), customers AS (
    SELECT uen, list(DISTINCT rpt_prd_end_dt) AS periods FROM account_universe WHERE uen IS NOT NULL GROUP BY uen
), states AS (
    SELECT period_end, list_contains(periods, period_end) AS is_active,
        list_contains(periods, period_end - day(period_end)::INT) AS was_active,
        list_min(periods) < period_end AS seen_earlier, list_max(periods) > period_end AS seen_later
    FROM calendar LEFT JOIN customers ON list_min(periods) <= period_end
)
SELECT period_end AS rpt_prd_end_dt, count(*) FILTER (is_active) AS active_cnt,
    count(*) FILTER (is_active AND NOT seen_earlier) AS new_cnt,
    count(*) FILTER (is_active AND was_active) AS continuing_cnt,
    count(*) FILTER (is_active AND seen_earlier AND NOT was_active) AS returning_cnt,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_cnt,
    count(*) FILTER (was_active AND NOT is_active AND NOT seen_later) AS lost_cnt
FROM states
GROUP BY period_end
