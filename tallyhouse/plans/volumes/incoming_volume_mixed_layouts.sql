-- The wide volumes of both layouts, with null months as zero.
WITH layouts AS (
    SELECT uen, rpt_prd_end_dt, [*COLUMNS('sum_credit_trans[0-9]+')]::DECIMAL(18, 2)[] AS volumes FROM op_acct_txn
    UNION ALL
    SELECT uen, rpt_prd_end_dt, [*COLUMNS('sum_credit_trans[0-9]+')]::DECIMAL(18, 2)[] FROM op_acct_txn_archive
), sums AS (
    SELECT *, coalesce(volumes[1], 0) AS latest, coalesce(list_sum(volumes[1:12]), 0) AS recent,
        list_sum(volumes[13:18]) AS older
    FROM layouts
)
SELECT uen, rpt_prd_end_dt, len(volumes)::INT AS month_columns,
    (latest * 0.75)::DOUBLE AS inc_trx_curr_usd, latest::DOUBLE AS inc_trx_curr_cad,
    (recent * 0.75)::DOUBLE AS inc_trx_prev_usd, recent::DOUBLE AS inc_trx_prev_cad,
    (recent - older) / nullif(older, 0) * 100 AS inc_trx_yoy
FROM sums
