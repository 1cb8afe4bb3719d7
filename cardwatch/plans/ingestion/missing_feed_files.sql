-- uses: named_deliveries
WITH files AS (
    SELECT * FROM named_deliveries WHERE feed IS NOT NULL
), folder_dates AS (
    SELECT folder, unnest((SELECT list(DISTINCT file_date) FROM files)) AS file_date FROM files GROUP BY folder
), expected AS (
    SELECT *, unnest(['transactions', 'terminals', 'passport_blacklist']) AS feed FROM folder_dates
)
SELECT folder, file_date, feed, if(count(arrived_at) = 0, 'missing', 'late') AS status,
    min(arrived_at) AS first_arrived_at
FROM expected LEFT JOIN files USING (folder, file_date, feed)
GROUP BY folder, file_date, feed
HAVING first_arrived_at IS NULL OR first_arrived_at >= file_date + 2
