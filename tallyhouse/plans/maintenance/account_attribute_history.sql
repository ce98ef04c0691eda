-- Runs of an account's reported periods with the same customer, product, branch and risk class.
WITH states AS (
    SELECT DISTINCT ON (acct_id, rpt_prd_end_dt) acct_id, rpt_prd_end_dt, uen, prod_cd, src_trnst_nbr, rsk_tp_id
    FROM account_universe
    ORDER BY uen NULLS LAST, prod_cd NULLS LAST, src_trnst_nbr NULLS LAST, rsk_tp_id NULLS LAST
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY acct_id ORDER BY rpt_prd_end_dt) - row_number() OVER (
            PARTITION BY acct_id, uen, prod_cd, src_trnst_nbr, rsk_tp_id ORDER BY rpt_prd_end_dt
        ) AS run
    FROM states
)
SELECT acct_id, row_number() OVER (PARTITION BY acct_id ORDER BY min(rpt_prd_end_dt))::INT AS version_no,
    uen, prod_cd, src_trnst_nbr, rsk_tp_id, min(rpt_prd_end_dt) AS first_period, max(rpt_prd_end_dt) AS last_period,
    version_no = count(*) OVER (PARTITION BY acct_id) AS is_latest
FROM runs
GROUP BY acct_id, uen, prod_cd, src_trnst_nbr, rsk_tp_id, run
