-- The holders left of each month's new holders of a product, through the table's last period.
WITH held AS (
    SELECT DISTINCT uen, prod_nm, rpt_prd_end_dt, min(rpt_prd_end_dt) OVER (PARTITION BY uen, prod_nm) AS cohort_end
    FROM account_universe
    WHERE uen IS NOT NULL AND prod_nm IS NOT NULL
), cohorts AS (
    SELECT prod_nm, cohort_end, count(DISTINCT uen) AS cohort_size,
        date_diff('month', cohort_end, (SELECT max(rpt_prd_end_dt) FROM account_universe)) AS oldest
    FROM held
    WHERE cohort_end > (SELECT min(rpt_prd_end_dt) FROM account_universe)
    GROUP BY prod_nm, cohort_end
), holders AS (
    SELECT prod_nm, cohort_end, date_diff('month', cohort_end, rpt_prd_end_dt) AS age, count(*) AS n
    FROM held
    GROUP BY ALL
)
SELECT prod_nm, cohort_end, age::INT AS months_since, cohort_size, coalesce(n, 0) AS holder_cnt,
    holder_cnt / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(0, oldest)) AS age FROM cohorts)
LEFT JOIN holders USING (prod_nm, cohort_end, age)
