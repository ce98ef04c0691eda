-- Text flags as 0 or 1, with account age and remaining term.
WITH flags AS (
    SELECT acct_id, rpt_prd_end_dt, rvlvr_ind, ac_open_dt, coalesce(ac_maturity_dt, maturity_dt) AS matures,
        MAP {'y': 1, 'yes': 1, '1': 1, 'n': 0, 'no': 0, '0': 0}[
            lower(trim(COLUMNS(['rlvr_ind', 'amortizing_ind', 'rdm_ind_mech', 'renew_ind_mech', 'new_ind_ips']), ' '))
        ]
    FROM account_universe
)
SELECT acct_id, rpt_prd_end_dt, rlvr_ind AS is_revolving, amortizing_ind AS is_amortizing,
    rdm_ind_mech AS is_redeemed, renew_ind_mech AS is_renewed, new_ind_ips AS is_new,
    (rlvr_ind <> rvlvr_ind) IS TRUE AS revolving_conflict,
    (rpt_prd_end_dt - ac_open_dt)::INT AS age_days, (matures - rpt_prd_end_dt)::INT AS days_to_maturity
FROM flags
