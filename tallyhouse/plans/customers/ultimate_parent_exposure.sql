-- Ownership paths walked down from every top, with the credit of 2024-12-31 summed along them.
WITH RECURSIVE credit AS (
    SELECT uen, sum(balance::DECIMAL(18, 2)) AS amount
    FROM account_universe
    WHERE rpt_prd_end_dt = DATE '2024-12-31' AND lvl1_prod_dsc = 'loans'
    GROUP BY uen
), paths AS (
    SELECT uen, [uen] AS owners
    FROM legal_entities
    WHERE parent_uen IS NULL OR parent_uen = uen OR parent_uen NOT IN (SELECT uen FROM legal_entities)
    UNION ALL
    SELECT e.uen, list_append(p.owners, e.uen)
    FROM paths p JOIN legal_entities e ON e.parent_uen = p.uen AND e.uen <> p.uen
), trees AS (
    SELECT ancestor AS uen, count(*) AS tree_size, coalesce(sum(amount), 0)::DOUBLE AS tree_crd_bal
    FROM (SELECT unnest(owners) AS ancestor, amount FROM paths LEFT JOIN credit USING (uen))
    GROUP BY ancestor
)
SELECT uen, owners[1] AS top_uen, (len(owners) - 1)::INT AS depth, tree_size,
    coalesce(amount, 0)::DOUBLE AS own_crd_bal, tree_crd_bal
FROM legal_entities LEFT JOIN paths USING (uen) LEFT JOIN trees USING (uen) LEFT JOIN credit USING (uen)
