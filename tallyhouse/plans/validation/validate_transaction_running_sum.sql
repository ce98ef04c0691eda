-- External credits between the two validation dates, with each customer's running sum.
WITH dated AS (
    SELECT uen, sum_credit_trans_ext1, try_cast(rpt_prd_end_dt AS DATE) AS rpt_prd_end_dt
    FROM op_acct_txn
    WHERE uen IS NOT NULL AND strftime(try_cast(rpt_prd_end_dt AS DATE), '%Y-%m-%d') = rpt_prd_end_dt
)
SELECT *, sum(sum_credit_trans_ext1::DECIMAL(18, 2)) OVER so_far::DOUBLE AS running_sum
FROM dated
WHERE rpt_prd_end_dt BETWEEN DATE '2023-09-30' AND DATE '2024-09-30'
WINDOW so_far AS (PARTITION BY uen ORDER BY rpt_prd_end_dt, sum_credit_trans_ext1 NULLS FIRST ROWS UNBOUNDED PRECEDING)
