-- Every posting with each running total of its account's credits dated 2024-01-01 or later.
WITH dated AS (
    SELECT * REPLACE (
        if(strftime(try_cast(value_dt AS DATE), '%Y-%m-%d') = value_dt, try_cast(value_dt AS DATE), NULL) AS value_dt
    )
    FROM postings
), reached AS (
    SELECT DISTINCT acct_id, sum(amount::DECIMAL(18, 2)) OVER so_far::DOUBLE AS total_sum_last_12_months
    FROM dated
    WHERE txn_tp = 'CREDIT' AND value_dt >= DATE '2024-01-01'
    WINDOW so_far AS (PARTITION BY acct_id ORDER BY value_dt, posting_id ROWS UNBOUNDED PRECEDING)
)
SELECT * FROM dated LEFT JOIN reached USING (acct_id)
