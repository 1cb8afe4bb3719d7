-- uses: blacklist_history, middle_blacklist_date
WITH instants AS (
    SELECT (file_date + 1)::TIMESTAMP - to_seconds(unnest([43200, 1, 0])) AS as_of FROM middle_blacklist_date
)
SELECT as_of, passport, entry_date, start_dttm
FROM instants
JOIN blacklist_history ON deleted_flg = 0 AND start_dttm <= as_of AND as_of < end_dttm::TIMESTAMP
