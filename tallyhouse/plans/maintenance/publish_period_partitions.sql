-- The control totals of the source, which the published table must reproduce.
SELECT rpt_prd_end_dt, count(*) AS row_cnt, count(DISTINCT uen) AS customer_cnt, count(DISTINCT acct_id) AS account_cnt,
    sum(balance::DECIMAL(18, 2))::DOUBLE AS balance_total, sum(txn_vol::DECIMAL(18, 2))::DOUBLE AS txn_vol_total
FROM account_universe
GROUP BY rpt_prd_end_dt
