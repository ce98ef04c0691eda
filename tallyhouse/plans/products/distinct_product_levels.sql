-- The product hierarchy as it occurs in the accounts.
SELECT DISTINCT lvl1_prod_dsc, lvl2_prod_dsc, lvl3_prod_dsc, lvl4_prod_dsc FROM account_universe
