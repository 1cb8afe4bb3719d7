-- uses: terminal_listings
WITH unused_terminals AS (
    FROM terminal_snapshots EXCEPT ALL FROM terminal_listings
), unused_entries AS (
    FROM blacklist_snapshots
    EXCEPT ALL
    SELECT passport, max(entry_date), file_date
    FROM blacklist_snapshots WHERE passport IS NOT NULL AND entry_date IS NOT NULL GROUP BY ALL
)
SELECT 'terminals' AS feed, file_date, if(terminal_id IS NULL, 'null_key', 'repeated_key') AS reason,
    count(*) AS row_count, * EXCLUDE (file_date)
FROM unused_terminals GROUP BY ALL
UNION ALL BY NAME
SELECT 'passport_blacklist' AS feed, *, count(*) AS row_count,
    CASE
        WHEN passport IS NULL THEN 'null_key' WHEN entry_date IS NULL THEN 'missing_value' ELSE 'repeated_key'
    END AS reason
FROM unused_entries GROUP BY ALL
