-- Third-level products held on the two validation dates.
SELECT DISTINCT uen, lvl3_prod_dsc, rpt_prd_end_dt
FROM account_universe
WHERE uen IS NOT NULL AND rpt_prd_end_dt IN (DATE '2023-09-30', DATE '2024-09-30')
