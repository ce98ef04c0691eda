-- Spellings that are padded, or differ only in case from the most frequent one that is not.
WITH spellings AS (
    SELECT column_name, spelling, trim(spelling, ' ' || chr(9)) AS bare, lower(bare) AS word,
        count(*) AS row_cnt, sum(balance::DECIMAL(18, 2))::DOUBLE AS balance_total
    FROM account_universe
    UNPIVOT (spelling FOR column_name IN (uen, lvl1_prod_dsc, prod_nm, ac_tp_cd, ccy))
    GROUP BY ALL
), usual AS (
    SELECT column_name, word, first(bare ORDER BY bare != spelling, row_cnt DESC, spelling) AS usual_spelling,
        max(if(bare = spelling, row_cnt, 0)) AS usual_row_cnt
    FROM spellings
    GROUP BY ALL
)
SELECT column_name, spelling, row_cnt, balance_total, usual_spelling, usual_row_cnt
FROM spellings JOIN usual USING (column_name, word)
WHERE spelling != usual_spelling
