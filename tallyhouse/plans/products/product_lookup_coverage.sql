-- Each normalized product key with its map entries and its account rows.
WITH both_sides AS (
    SELECT map_id, acct_id, balance, coalesce(lower(trim(COLUMNS('lvl._prod_dsc'), ' ')), 'default_value')
    FROM (FROM account_universe UNION ALL BY NAME FROM product_map)
), counted AS (
    SELECT concat_ws('|', lvl1_prod_dsc, lvl2_prod_dsc, lvl3_prod_dsc, lvl4_prod_dsc) AS join_key,
        count(map_id) AS map_cnt, count(acct_id) AS row_cnt, count(DISTINCT acct_id) AS account_cnt,
        sum(balance::DECIMAL(18, 2))::DOUBLE AS balance_total
    FROM both_sides
    GROUP BY ALL
)
SELECT join_key,
    CASE WHEN row_cnt = 0 THEN 'unused' WHEN map_cnt = 0 THEN 'unmapped' WHEN map_cnt = 1 THEN 'mapped'
        ELSE 'ambiguous' END AS status,
    map_cnt, row_cnt, account_cnt, balance_total
FROM counted
