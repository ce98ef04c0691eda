-- Moves between exact deposit deciles from 2023-12-31 to 2024-12-31.
WITH depositors AS (
    SELECT rpt_prd_end_dt, uen, coalesce(sum(balance::DECIMAL(18, 2)), 0) AS amount
    FROM account_universe
    WHERE uen IS NOT NULL AND lvl1_prod_dsc = 'deposits'
    GROUP BY ALL
), placed AS (
    SELECT *, rank() OVER (PARTITION BY rpt_prd_end_dt ORDER BY amount) - 1 AS smaller,
        (1 + 10 * smaller // count(*) OVER (PARTITION BY rpt_prd_end_dt))::INT AS decile
    FROM depositors
)
SELECT p.decile AS prev_decile, c.decile AS curr_decile, count(*) AS customer_cnt,
    coalesce(sum(p.amount), 0)::DOUBLE AS prev_total, coalesce(sum(c.amount), 0)::DOUBLE AS curr_total
FROM (FROM placed WHERE rpt_prd_end_dt = DATE '2023-12-31') p
FULL JOIN (FROM placed WHERE rpt_prd_end_dt = DATE '2024-12-31') c USING (uen)
GROUP BY ALL
