-- Funded demand and savings accounts on 2024-12-31 that were neither opened nor used in 2024.
WITH funded AS (
    SELECT acct_id, min(uen) AS uen, max(balance) AS balance
    FROM account_universe
    WHERE rpt_prd_end_dt = DATE '2024-12-31' AND ac_tp_cd = 'D'
    GROUP BY acct_id
    HAVING max(balance) > 0 AND (min(ac_open_dt) >= DATE '2024-01-01') IS NOT TRUE
), used AS (
    SELECT acct_id, make_timestamp(epoch_us(posted_ts))::DATE AS booked
    FROM postings
    WHERE txn_tp IN ('CREDIT', 'DEBIT') AND booked <= DATE '2024-12-31'
)
SELECT acct_id, uen, balance, max(booked) AS last_used_dt, (DATE '2024-12-31' - max(booked))::INT AS idle_days
FROM funded LEFT JOIN used USING (acct_id)
WHERE acct_id NOT IN (SELECT acct_id FROM used WHERE year(booked) = 2024)
GROUP BY acct_id, uen, balance
