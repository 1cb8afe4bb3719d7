WITH listings AS (
    SELECT 'terminals' AS feed, file_date, terminal_id AS id, count(*) AS copies,
        count(DISTINCT terminal_snapshots) AS variants
    FROM terminal_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'passport_blacklist', file_date, passport, count(*), count(DISTINCT blacklist_snapshots)
    FROM blacklist_snapshots GROUP BY ALL
), snapshots AS (
    SELECT feed, file_date, sum(copies)::BIGINT AS row_count, sum(if(id IS NULL, copies, 0))::BIGINT AS null_key_rows,
        count(id) AS key_count, count(id) FILTER (copies > 1) AS repeated_keys,
        count(id) FILTER (variants > 1) AS conflicting_keys,
        lag(file_date) OVER (PARTITION BY feed ORDER BY file_date) AS previous_date
    FROM listings GROUP BY feed, file_date
)
SELECT * EXCLUDE (previous_date),
    (
        SELECT count(DISTINCT id) FROM listings
        WHERE listings.feed = snapshots.feed AND listings.file_date IN (snapshots.file_date, previous_date)
    ) - key_count AS dropped_keys,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM snapshots
