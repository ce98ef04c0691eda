-- The twenty largest depositors of each period.
WITH depositors AS (
    SELECT rpt_prd_end_dt, uen, sum(balance::DECIMAL(18, 2)) AS amount
    FROM account_universe
    WHERE uen IS NOT NULL AND lvl1_prod_dsc = 'deposits'
    GROUP BY ALL
    HAVING amount > 0
)
SELECT rpt_prd_end_dt, row_number() OVER ranked::INT AS position, uen, amount::DOUBLE AS dep_bal,
    amount / sum(amount) OVER everyone AS share,
    sum(amount) OVER ranked / sum(amount) OVER everyone AS cumulative_share
FROM depositors
WINDOW everyone AS (PARTITION BY rpt_prd_end_dt), ranked AS (PARTITION BY rpt_prd_end_dt ORDER BY amount DESC, uen)
QUALIFY row_number() OVER ranked <= 20
