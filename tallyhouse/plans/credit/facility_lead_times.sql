-- Days from approval to acceptance and to opening, per facility product and opening year.
WITH facilities AS (
    SELECT min(comc_prod_nm) AS product, min(bank_approved_dt) AS approved, min(cust_acceptance_dt) AS accepted,
        min(fcy_open_dt) AS opened,
        CASE WHEN approved IS NULL OR accepted IS NULL OR opened IS NULL THEN 'incomplete'
            WHEN accepted < approved OR opened < accepted THEN 'disordered' ELSE 'valid' END AS state
    FROM account_universe
    WHERE fcy_id IS NOT NULL
    GROUP BY fcy_id
), grouped AS (
    SELECT product AS comc_prod_nm, year(opened)::INT AS open_year, count(*) AS facility_cnt,
        count(*) FILTER (state = 'incomplete') AS incomplete_cnt,
        count(*) FILTER (state = 'disordered') AS disordered_cnt,
        avg(accepted - approved) FILTER (state = 'valid') AS avg_days_to_accept,
        list_sort(list((opened - approved)::INT) FILTER (state = 'valid')) AS waits
    FROM facilities
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(len(waits) + 1) // 2] AS median_days_to_open,
    waits[(9 * len(waits) + 9) // 10] AS p90_days_to_open
FROM grouped
