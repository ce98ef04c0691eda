-- How many rows name each product for each customer and period.
WITH dated AS (
    SELECT uen, prod_nm, try_cast(rpt_prd_end_date AS DATE) AS parsed,
        if(strftime(parsed, '%Y-%m-%d') = rpt_prd_end_date, parsed, NULL) AS period_end
    FROM borrower_balances
)
SELECT uen, period_end AS rpt_prd_end_date, prod_nm, count(*) AS row_cnt
FROM dated
GROUP BY ALL
