-- The product names of each customer and period, repeats included, as one text.
WITH dated AS (
    SELECT uen, prod_nm, try_cast(rpt_prd_end_date AS DATE) AS parsed,
        if(strftime(parsed, '%Y-%m-%d') = rpt_prd_end_date, parsed, NULL) AS period_end
    FROM borrower_balances
)
SELECT uen, period_end AS rpt_prd_end_date, coalesce(string_agg(prod_nm, ', ' ORDER BY prod_nm), '') AS product_list
FROM dated
GROUP BY ALL
