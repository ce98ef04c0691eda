-- Drawn amounts against revolving limits, with each account and each limit counted once.
WITH accounts AS (
    SELECT uen, rpt_prd_end_dt, fcy_id, acct_id,
        max(balance::DECIMAL(18, 2)) AS used, max(original_auth_amt::DECIMAL(18, 2)) AS granted
    FROM account_universe
    WHERE rvlvr_ind = 1 AND uen IS NOT NULL AND fcy_id IS NOT NULL
    GROUP BY ALL
), facilities AS (
    SELECT uen, rpt_prd_end_dt, fcy_id, coalesce(sum(used), 0) AS used, coalesce(max(granted), 0) AS granted
    FROM accounts
    GROUP BY ALL
)
SELECT uen, rpt_prd_end_dt, count(*) AS facility_cnt, sum(used)::DOUBLE AS drawn, sum(granted)::DOUBLE AS authorized,
    coalesce(sum(granted - used) FILTER (granted > used), 0)::DOUBLE AS undrawn,
    count(*) FILTER (used > granted) AS over_limit_cnt, sum(used) / nullif(sum(granted), 0) AS utilization
FROM facilities
GROUP BY ALL
