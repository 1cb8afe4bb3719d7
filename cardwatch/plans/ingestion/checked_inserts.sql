WITH targets AS (
    SELECT *, CASE target_table
        WHEN 'cards' THEN ['card_num', 'account', 'create_dt', 'update_dt']
        WHEN 'accounts' THEN ['account', 'valid_to', 'client', 'create_dt', 'update_dt']
        WHEN 'bank_clients' THEN ['client_id', 'last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
            'passport_valid_to', 'phone', 'create_dt', 'update_dt']
    END AS allowed
    FROM master_inserts
), cells AS (
    SELECT statement_id, unnest(column_names) AS name, unnest(literals) AS literal FROM master_inserts
), statuses AS (
    SELECT statement_id, target_table, CASE
        WHEN allowed IS NULL THEN 'unknown_table'
        WHEN coalesce(len(literals), 0) <> count(*) OR count(DISTINCT name) FILTER (name IN allowed) <> count(*)
            THEN 'bad_columns'
        WHEN bool_or(
            name IN ('valid_to', 'date_of_birth', 'passport_valid_to', 'create_dt', 'update_dt')
            AND (literal IS DISTINCT FROM try_cast(literal AS DATE)::TEXT OR length(literal) <> 10)
        ) THEN 'bad_date'
        WHEN max(length(literal)) > 128 THEN 'too_long'
        ELSE 'loaded'
    END AS status
    FROM targets LEFT JOIN cells USING (statement_id)
    GROUP BY statement_id, target_table, allowed, literals
), loaded AS (
    SELECT statement_id, map(list(name), list(literal)) AS cell
    FROM cells JOIN statuses USING (statement_id) WHERE status = 'loaded' GROUP BY statement_id
)
SELECT statement_id, target_table, status, cell['card_num'] AS card_num, cell['account'] AS account,
    cell['valid_to']::DATE AS valid_to, cell['client'] AS client, cell['client_id'] AS client_id,
    cell['last_name'] AS last_name, cell['first_name'] AS first_name, cell['patronymic'] AS patronymic,
    cell['date_of_birth']::DATE AS date_of_birth, cell['passport_num'] AS passport_num,
    cell['passport_valid_to']::DATE AS passport_valid_to, cell['phone'] AS phone,
    cell['create_dt']::DATE AS create_dt, cell['update_dt']::DATE AS update_dt
FROM statuses LEFT JOIN loaded USING (statement_id)
