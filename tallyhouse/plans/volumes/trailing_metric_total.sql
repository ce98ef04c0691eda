-- Every posting with its customer's credits dated 2024-01-01 or later.
WITH dated AS (
    SELECT * REPLACE (
        if(strftime(try_cast(value_dt AS DATE), '%Y-%m-%d') = value_dt, try_cast(value_dt AS DATE), NULL) AS value_dt
    )
    FROM postings
)
SELECT *,
    sum(amount::DECIMAL(18, 2)) FILTER (uen IS NOT NULL AND txn_tp = 'CREDIT' AND value_dt >= DATE '2024-01-01')
        OVER (PARTITION BY uen)::DOUBLE AS total_sum_last_12_months
FROM dated
