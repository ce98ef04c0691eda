-- Deposit balances by account type on the two validation dates.
SELECT uen, sum(balance::DECIMAL(18, 2))::DOUBLE AS agg_balance, rpt_prd_end_dt
FROM account_universe
WHERE uen IS NOT NULL AND rpt_prd_end_dt IN (DATE '2023-09-30', DATE '2024-09-30') AND ac_tp_cd IN ('D', 'T')
GROUP BY ALL
