-- Customers tied together by chains of shared accounts or customer numbers.
WITH RECURSIVE uses AS (
    SELECT DISTINCT uen, acct_id, apms_cstmr_id FROM account_universe WHERE uen IS NOT NULL
), links AS (
    SELECT a.uen AS source, b.uen AS target FROM uses a JOIN uses b USING (acct_id)
    UNION
    SELECT a.uen, b.uen FROM uses a JOIN uses b USING (apms_cstmr_id)
), reach AS (
    SELECT uen, uen AS reached FROM uses
    UNION
    SELECT uen, target FROM reach JOIN links ON source = reached
)
SELECT uen, min(reached) AS group_uen, count(*) OVER (PARTITION BY group_uen) AS group_size
FROM reach
GROUP BY uen
