-- One clean row per account and period, with the names of what was changed.
WITH published AS (
    SELECT rpt_prd_end_dt, first(usd_rate ORDER BY rate_dt DESC, published_ts DESC, usd_rate DESC) AS published_rate
    FROM (SELECT DISTINCT rpt_prd_end_dt FROM account_universe)
    JOIN fx_rates ON ccy = 'CAD' AND usd_rate > 0 AND rate_dt <= rpt_prd_end_dt
    GROUP BY ALL
), usual_names AS (
    SELECT lower(bare) AS word, first(bare ORDER BY bare != prod_nm, uses DESC, prod_nm) AS usual_name
    FROM (SELECT prod_nm, trim(prod_nm, ' ' || chr(9)) AS bare, count(*) AS uses FROM account_universe GROUP BY ALL)
    GROUP BY ALL
), versions AS (
    SELECT acct_id, rpt_prd_end_dt, balance, uen, lvl1_prod_dsc, lvl2_prod_dsc, prod_nm, ccy, exg_rate_val, txn_vol,
        count(*) AS copies
    FROM account_universe
    GROUP BY ALL
), single AS (
    SELECT *, nullif(trim(uen, ' ' || chr(9)), '') AS own_uen, lower(trim(prod_nm, ' ' || chr(9))) AS word,
        CASE WHEN count(*) OVER account_month > 1 THEN ['conflict'] WHEN copies > 1 THEN ['copy'] ELSE [] END AS dropped
    FROM versions
    WINDOW account_month AS (PARTITION BY acct_id, rpt_prd_end_dt)
    QUALIFY 1 = row_number() OVER (
        account_month ORDER BY balance DESC, uen DESC, lvl1_prod_dsc DESC, lvl2_prod_dsc DESC, prod_nm DESC, ccy DESC,
        exg_rate_val DESC, txn_vol DESC
    )
), cleaned AS (
    SELECT *,
        coalesce(own_uen, lag(own_uen IGNORE NULLS) OVER in_time, lead(own_uen IGNORE NULLS) OVER in_time) AS customer,
        nullif(lower(trim(lvl1_prod_dsc, ' ' || chr(9))), '') AS category,
        nullif(trim(lvl2_prod_dsc, ' ' || chr(9)), '') AS subcategory,
        nullif(usual_name, '') AS product,
        nullif(upper(trim(ccy, ' ' || chr(9))), '') AS currency,
        coalesce(published_rate, if(exg_rate_val > 0, exg_rate_val, NULL)) AS rate
    FROM single LEFT JOIN published USING (rpt_prd_end_dt) LEFT JOIN usual_names USING (word)
    WINDOW in_time AS (PARTITION BY acct_id ORDER BY rpt_prd_end_dt)
)
SELECT acct_id, rpt_prd_end_dt, customer AS uen, category AS lvl1_prod_dsc, subcategory AS lvl2_prod_dsc,
    product AS prod_nm, currency AS ccy, rate AS exg_rate_val, balance, txn_vol,
    dropped || if(customer IS DISTINCT FROM cleaned.uen, ['uen'], [])
        || if(category IS DISTINCT FROM cleaned.lvl1_prod_dsc, ['lvl1_prod_dsc'], [])
        || if(subcategory IS DISTINCT FROM cleaned.lvl2_prod_dsc, ['lvl2_prod_dsc'], [])
        || if(product IS DISTINCT FROM cleaned.prod_nm, ['prod_nm'], [])
        || if(currency IS DISTINCT FROM cleaned.ccy, ['ccy'], [])
        || if(rate IS DISTINCT FROM cleaned.exg_rate_val, ['exg_rate_val'], []) AS repaired
FROM cleaned
