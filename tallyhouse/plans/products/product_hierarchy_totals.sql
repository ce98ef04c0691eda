-- Every node of the product hierarchy in each period, from the grand total at depth 0.
SELECT rpt_prd_end_dt,
    (4 - bit_count(grouping(lvl1_prod_dsc, lvl2_prod_dsc, lvl3_prod_dsc, lvl4_prod_dsc)))::INT AS depth,
    lvl1_prod_dsc, lvl2_prod_dsc, lvl3_prod_dsc, lvl4_prod_dsc,
    count(DISTINCT acct_id) AS account_cnt, count(DISTINCT uen) AS customer_cnt,
    sum(balance::DECIMAL(18, 2))::DOUBLE AS bal_cad,
    sum(balance::DECIMAL(18, 2) * exg_rate_val::DECIMAL(20, 12))::DOUBLE AS bal_usd
FROM account_universe
GROUP BY rpt_prd_end_dt, ROLLUP (lvl1_prod_dsc, lvl2_prod_dsc, lvl3_prod_dsc, lvl4_prod_dsc)
