WITH parts AS (
    SELECT *, string_split(file_path, '/')[-1] AS name,
        try_strptime(regexp_extract(name, '[0-9]{8}'), '%d%m%Y')::DATE AS named_date,
        regexp_full_match(name, 'transactions_[0-9]{8}\.txt|(terminals|passport_blacklist)_[0-9]{8}\.xlsx')
            AND year(named_date) > 0 AS is_feed_file
    FROM inbox_files
)
SELECT delivery_id, file_path, arrived_at, file_bytes, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
    if(is_feed_file, regexp_replace(name, '_[0-9].*', ''), NULL) AS feed,
    if(is_feed_file, named_date, NULL) AS file_date
FROM parts
