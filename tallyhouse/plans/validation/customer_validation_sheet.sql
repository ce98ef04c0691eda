-- Thirteen month-ends of customer 09100457 in all three sources.
WITH calendar AS (
    SELECT last_day(DATE '2023-09-01' + to_months(step::INT)) AS period_end FROM range(13) steps(step)
), monthly AS (
    SELECT period_end,
        (SELECT sum(balance::DECIMAL(18, 2)) FROM account_universe
            WHERE uen = '09100457' AND rpt_prd_end_dt = period_end AND ac_tp_cd IN ('D', 'T')) AS deposits,
        (SELECT sum(DISTINCT balance_new_1::DECIMAL(18, 2)) FROM term_loans
            WHERE uen = '09100457' AND rpt_prd_end_dt = period_end::VARCHAR) AS loans,
        (SELECT sum(sum_credit_trans_ext1::DECIMAL(18, 2)) FROM op_acct_txn
            WHERE uen = '09100457' AND rpt_prd_end_dt = period_end::VARCHAR) AS credits,
        (SELECT list(lvl3_prod_dsc) FROM account_universe
            WHERE uen = '09100457' AND rpt_prd_end_dt = period_end) AS held
    FROM calendar
)
SELECT period_end AS rpt_prd_end_dt, deposits::DOUBLE AS deposit_balance, loans::DOUBLE AS term_loan_balance,
    credits::DOUBLE AS external_credits, sum(credits) OVER (ORDER BY period_end)::DOUBLE AS running_credits,
    coalesce(list_sort(list_distinct(held)), []) AS products
FROM monthly
