WITH master_rows AS (
    SELECT 'cards' AS table_name, card_num AS key_value, cards::TEXT AS content,
        EXISTS (FROM accounts WHERE accounts.account = cards.account) AS has_parent, true AS is_used
    FROM cards
    UNION ALL
    SELECT 'accounts', account, accounts::TEXT, EXISTS (FROM bank_clients WHERE client_id = client),
        EXISTS (FROM cards WHERE cards.account = accounts.account)
    FROM accounts
    UNION ALL
    SELECT 'bank_clients', client_id, bank_clients::TEXT, true, EXISTS (FROM accounts WHERE client = client_id)
    FROM bank_clients
), compared AS (
    SELECT *, count(*) OVER same_key AS key_rows, count(DISTINCT content) OVER same_key AS variants
    FROM master_rows WINDOW same_key AS (PARTITION BY table_name, key_value)
), problems AS (
    SELECT table_name, key_value, unnest(if(key_value IS NULL, ['null_key'], [
        CASE WHEN variants > 1 THEN 'conflicting_key' WHEN key_rows > 1 THEN 'repeated_row' END,
        if(has_parent, NULL, 'missing_parent'),
        if(is_used, NULL, 'unreferenced')
    ])) AS problem
    FROM compared
)
SELECT table_name, problem, key_value, count(*) AS row_count FROM problems WHERE problem IS NOT NULL GROUP BY ALL
