-- Each customer's deposits and loans from one year-end to the next, by what became of every account.
WITH positions AS (
    SELECT rpt_prd_end_dt, acct_id, uen, lvl1_prod_dsc, coalesce(sum(balance::DECIMAL(18, 2)), 0) AS amount
    FROM account_universe
    GROUP BY ALL
), earlier AS (
    SELECT acct_id, uen, lvl1_prod_dsc, amount AS was FROM positions WHERE rpt_prd_end_dt = '2023-12-31'
), later AS (
    SELECT acct_id, uen, lvl1_prod_dsc, amount AS now FROM positions WHERE rpt_prd_end_dt = '2024-12-31'
), paired AS (
    SELECT *, acct_id IN (SELECT acct_id FROM earlier) AS existed, acct_id IN (SELECT acct_id FROM later) AS remains
    FROM earlier FULL JOIN later USING (acct_id, uen, lvl1_prod_dsc)
)
SELECT uen, lvl1_prod_dsc,
    coalesce(sum(was), 0)::DOUBLE AS opening,
    coalesce(sum(now) FILTER (NOT existed), 0)::DOUBLE AS opened,
    coalesce(sum(was) FILTER (NOT remains), 0)::DOUBLE AS closed,
    coalesce(sum(now) FILTER (existed AND was IS NULL), 0)::DOUBLE AS moved_in,
    coalesce(sum(was) FILTER (remains AND now IS NULL), 0)::DOUBLE AS moved_out,
    coalesce(sum(now - was), 0)::DOUBLE AS growth,
    coalesce(sum(now), 0)::DOUBLE AS closing
FROM paired
WHERE uen IS NOT NULL AND lvl1_prod_dsc IN ('deposits', 'loans')
GROUP BY uen, lvl1_prod_dsc
