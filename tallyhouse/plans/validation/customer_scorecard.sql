-- The four metric families on 2024-09-30 against 2023-09-30.
WITH accounts AS (
    SELECT uen, rpt_prd_end_dt::VARCHAR AS dated, count(DISTINCT lvl3_prod_dsc)::INT AS prd,
        sum(balance::DECIMAL(18, 2)) FILTER (ac_tp_cd IN ('D', 'T'))::DOUBLE AS dep
    FROM account_universe
    GROUP BY ALL
), loans AS (
    SELECT uen, rpt_prd_end_dt AS dated, sum(DISTINCT balance_new_1::DECIMAL(18, 2))::DOUBLE AS loan
    FROM term_loans
    GROUP BY ALL
), volumes AS (
    SELECT uen, rpt_prd_end_dt AS dated, sum(sum_credit_trans_ext1::DECIMAL(18, 2))::DOUBLE AS txn
    FROM op_acct_txn
    GROUP BY ALL
), joined AS (
    FROM accounts FULL JOIN loans USING (uen, dated) FULL JOIN volumes USING (uen, dated) WHERE uen IS NOT NULL
)
SELECT uen,
    c.dep AS dep_curr, p.dep AS dep_prev, (c.dep - p.dep) / nullif(p.dep, 0) AS dep_yoy,
    c.loan AS loan_curr, p.loan AS loan_prev, (c.loan - p.loan) / nullif(p.loan, 0) AS loan_yoy,
    c.txn AS txn_curr, p.txn AS txn_prev, (c.txn - p.txn) / nullif(p.txn, 0) AS txn_yoy,
    coalesce(c.prd, 0) AS prd_curr, coalesce(p.prd, 0) AS prd_prev,
    (prd_curr - prd_prev) / nullif(prd_prev, 0) AS prd_yoy
FROM (FROM joined WHERE dated = '2024-09-30') c FULL JOIN (FROM joined WHERE dated = '2023-09-30') p USING (uen)
