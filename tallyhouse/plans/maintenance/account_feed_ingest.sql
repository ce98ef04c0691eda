-- Every feed line with its first failed check, or with its typed fields.
WITH split AS (
    SELECT line_id, [trim(part, ' ') FOR part IN string_split(raw_line, '|')] AS f FROM account_feed
), checked AS (
    SELECT line_id,
        CASE WHEN len(f) <> 8 THEN 'fields'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'acct_id'
            WHEN (strftime(try_cast(f[2] AS DATE), '%Y-%m-%d') = f[2]) IS NOT TRUE THEN 'period'
            WHEN f[3] = '' THEN 'uen'
            WHEN NOT regexp_full_match(f[7], '(-?[0-9]{1,15}([.][0-9]+)?)?') THEN 'balance'
            WHEN NOT regexp_full_match(f[8], '(-?[0-9]{1,15}([.][0-9]+)?)?') THEN 'rate' END AS reject_reason,
        if(reject_reason IS NULL, [nullif(part, '') FOR part IN f], NULL) AS good
    FROM split
)
SELECT line_id, reject_reason, good[1]::BIGINT AS acct_id, good[2]::DATE AS rpt_prd_end_dt, good[3] AS uen,
    good[4] AS lvl1_prod_dsc, good[5] AS prod_nm, good[6] AS ccy,
    good[7]::DOUBLE AS balance, good[8]::DOUBLE AS exg_rate_val
FROM checked
