-- Months 1 to 12 of each row against months 13 to 18. A null month makes its sum null.
WITH exact AS (
    SELECT uen, rpt_prd_end_dt, COLUMNS('sum_credit_trans[0-9]+')::DECIMAL(18, 2) FROM op_acct_txn
), sums AS (
    SELECT *,
        sum_credit_trans1 + sum_credit_trans2 + sum_credit_trans3 + sum_credit_trans4
            + sum_credit_trans5 + sum_credit_trans6 + sum_credit_trans7 + sum_credit_trans8
            + sum_credit_trans9 + sum_credit_trans10 + sum_credit_trans11 + sum_credit_trans12 AS recent,
        sum_credit_trans13 + sum_credit_trans14 + sum_credit_trans15
            + sum_credit_trans16 + sum_credit_trans17 + sum_credit_trans18 AS older
    FROM exact
)
SELECT uen, rpt_prd_end_dt,
    (sum_credit_trans1 * 0.75)::DOUBLE AS inc_trx_curr_usd, sum_credit_trans1::DOUBLE AS inc_trx_curr_cad,
    (recent * 0.75)::DOUBLE AS inc_trx_prev_usd, recent::DOUBLE AS inc_trx_prev_cad,
    (recent - older) / nullif(older, 0) * 100 AS inc_trx_yoy
FROM sums
