-- Customers reporting on 2024-12-31: their volume then and in the 365 days before.
WITH tagged AS (
    SELECT uen, try_cast(rpt_prd_end_dt AS DATE) AS dated,
        dated = DATE '2024-12-31' AS curr, dated BETWEEN DATE '2024-01-01' AND DATE '2024-12-30' AS prev,
        sum_credit_trans1::DECIMAL(18, 2) AS cad, cad * exg_rate_val::DECIMAL(20, 12) AS usd
    FROM op_acct_txn
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
)
SELECT uen,
    coalesce(sum(usd) FILTER (curr), 0)::DOUBLE AS inc_trx_curr_usd,
    coalesce(sum(cad) FILTER (curr), 0)::DOUBLE AS inc_trx_curr_cad,
    coalesce(sum(usd) FILTER (prev), 0)::DOUBLE AS inc_trx_prev_usd,
    coalesce(sum(cad) FILTER (prev), 0)::DOUBLE AS inc_trx_prev_cad
FROM tagged
WHERE uen IN (SELECT uen FROM tagged WHERE curr)
GROUP BY uen
