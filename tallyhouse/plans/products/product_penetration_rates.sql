-- The share of each industry's customers who hold a product, now and a year earlier.
WITH held AS (
    SELECT rpt_prd_end_dt, coalesce(industry, 'unknown') AS industry, uen, prod_nm
    FROM account_universe LEFT JOIN legal_entities USING (uen)
    WHERE uen IS NOT NULL
), customers AS (
    SELECT rpt_prd_end_dt, industry, count(DISTINCT uen) AS n FROM held GROUP BY ALL
), holders AS (
    SELECT rpt_prd_end_dt, last_day(rpt_prd_end_dt - INTERVAL 1 YEAR) AS year_ago, industry, prod_nm,
        count(DISTINCT uen) AS n
    FROM held
    WHERE prod_nm IS NOT NULL
    GROUP BY ALL
)
SELECT h.rpt_prd_end_dt, h.industry, h.prod_nm, h.n AS holder_cnt, c.n AS customer_cnt,
    h.n / c.n AS penetration, coalesce(hp.n, 0) / cp.n AS penetration_prev
FROM holders h
JOIN customers c ON c.rpt_prd_end_dt = h.rpt_prd_end_dt AND c.industry = h.industry
LEFT JOIN customers cp ON cp.rpt_prd_end_dt = h.year_ago AND cp.industry = h.industry
LEFT JOIN holders hp ON hp.rpt_prd_end_dt = h.year_ago AND hp.industry = h.industry AND hp.prod_nm = h.prod_nm
