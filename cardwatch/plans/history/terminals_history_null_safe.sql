-- uses: terminal_listings
WITH days AS (
    SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date FROM terminal_snapshots GROUP BY file_date
), carried AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, next_date AS file_date
    FROM terminal_listings JOIN days USING (file_date)
    WHERE next_date IS NOT NULL
), changes AS (
    SELECT *, 0 AS deleted_flg FROM (SELECT * FROM terminal_listings EXCEPT SELECT * FROM carried)
    UNION ALL
    SELECT *, 1 FROM carried ANTI JOIN terminal_listings USING (terminal_id, file_date)
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, deleted_flg,
    (file_date + 1)::TIMESTAMP AS start_dttm,
    coalesce(
        lead(file_date + 1) OVER (PARTITION BY terminal_id ORDER BY file_date) || ' 00:00:00', '5999-12-31 23:59:59'
    ) AS end_dttm
FROM changes
