-- The loan system's distinct balances on the two validation dates.
SELECT DISTINCT uen, balance_new_1, rpt_prd_end_dt::DATE AS rpt_prd_end_dt
FROM term_loans
WHERE uen IS NOT NULL AND rpt_prd_end_dt IN ('2023-09-30', '2024-09-30')
