-- Account rows joined to the product map on their normalized levels.
WITH accounts AS (
    SELECT acct_id, rpt_prd_end_dt, uen, balance,
        coalesce(lower(trim(COLUMNS('lvl._prod_dsc'), ' ')), 'default_value')
    FROM account_universe
), entries AS (
    SELECT map_id, prod_family, report_line, coalesce(lower(trim(COLUMNS('lvl._prod_dsc'), ' ')), 'default_value')
    FROM product_map
)
SELECT a.*, map_id, prod_family, report_line
FROM (SELECT *, concat_ws('|', *COLUMNS('lvl._prod_dsc')) AS join_key FROM accounts) a
LEFT JOIN (SELECT *, concat_ws('|', *COLUMNS('lvl._prod_dsc')) AS join_key FROM entries) USING (join_key)
