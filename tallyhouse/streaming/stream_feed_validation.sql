-- The quality record once the whole feed has arrived.
WITH split AS (
    SELECT file_nm, received_ts, [trim(part, ' ') FOR part IN string_split(raw_line, '|')] AS f FROM account_feed
)
SELECT file_nm,
    CASE WHEN len(f) <> 8 THEN 'fields'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'acct_id'
        WHEN (strftime(try_cast(f[2] AS DATE), '%Y-%m-%d') = f[2]) IS NOT TRUE THEN 'period'
        WHEN f[3] = '' THEN 'uen'
        WHEN NOT regexp_full_match(f[7], '(-?[0-9]{1,15}([.][0-9]+)?)?') THEN 'balance'
        WHEN NOT regexp_full_match(f[8], '(-?[0-9]{1,15}([.][0-9]+)?)?') THEN 'rate'
        ELSE 'accepted' END AS outcome,
    count(*) AS line_cnt, max(received_ts) AS last_received_ts
FROM split
GROUP BY ALL
