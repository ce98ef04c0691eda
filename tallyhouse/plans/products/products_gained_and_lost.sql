-- Products held on 2024-12-31 against those held on 2023-12-31.
WITH held AS (
    SELECT uen, prod_nm,
        prod_nm IS NOT NULL AND min(rpt_prd_end_dt) = DATE '2023-12-31' AS earlier,
        prod_nm IS NOT NULL AND max(rpt_prd_end_dt) = DATE '2024-12-31' AS later
    FROM account_universe
    WHERE uen IS NOT NULL AND rpt_prd_end_dt IN (DATE '2023-12-31', DATE '2024-12-31')
    GROUP BY uen, prod_nm
)
SELECT uen,
    coalesce(list_sort(list(prod_nm) FILTER (later AND NOT earlier)), []) AS gained,
    coalesce(list_sort(list(prod_nm) FILTER (earlier AND NOT later)), []) AS lost,
    coalesce(list_sort(list(prod_nm) FILTER (earlier AND later)), []) AS kept,
    len(kept) / nullif(count(prod_nm), 0) AS overlap
FROM held
GROUP BY uen
