-- uses: checked_inserts
WITH base AS (
    SELECT * FROM accounts WHERE account IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account
        ORDER BY update_dt DESC NULLS LAST, valid_to DESC NULLS LAST, client DESC NULLS LAST, create_dt DESC NULLS LAST
    ) = 1
), effective AS (
    SELECT account, valid_to, client, create_dt, update_dt
    FROM checked_inserts WHERE target_table = 'accounts' AND status = 'loaded' AND account IS NOT NULL
    QUALIFY statement_id = max(statement_id) OVER (PARTITION BY account)
    EXCEPT
    SELECT * FROM base
)
SELECT *, if(account IN (SELECT account FROM base), 'updated', 'inserted') AS action FROM effective
UNION ALL
SELECT *, 'unchanged' FROM base ANTI JOIN effective USING (account)
