-- Deposits and loans per branch and period, ranked inside the department.
WITH branches AS (
    SELECT rpt_prd_end_dt, src_resp_node_dept_id, src_trnst_nbr, count(DISTINCT uen) AS customer_cnt,
        coalesce(sum(balance::DECIMAL(18, 2)) FILTER (lvl1_prod_dsc = 'deposits'), 0)::DOUBLE AS dep_bal,
        coalesce(sum(balance::DECIMAL(18, 2)) FILTER (lvl1_prod_dsc = 'loans'), 0)::DOUBLE AS crd_bal
    FROM account_universe
    GROUP BY ALL
)
SELECT *, crd_bal / nullif(dep_bal, 0) AS loan_to_deposit,
    rank() OVER (PARTITION BY rpt_prd_end_dt, src_resp_node_dept_id ORDER BY dep_bal DESC)::INT AS dep_rank
FROM branches
