WITH fleets AS (
    SELECT terminal_city, terminal_type, count(DISTINCT terminal_id) AS terminal_count, file_date
    FROM terminal_snapshots WHERE terminal_city IS NOT NULL AND terminal_type IS NOT NULL GROUP BY ALL
), days AS (
    SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date FROM terminal_snapshots GROUP BY file_date
), carried AS (
    SELECT terminal_city, terminal_type, terminal_count AS old_count, next_date AS file_date
    FROM fleets JOIN days USING (file_date)
    WHERE next_date IS NOT NULL
), changes AS (
    SELECT * FROM fleets FULL JOIN carried USING (terminal_city, terminal_type, file_date)
    WHERE terminal_count IS DISTINCT FROM old_count
)
SELECT terminal_city, terminal_type, coalesce(this.terminal_count, old_count) AS terminal_count,
    (this.terminal_count IS NULL)::INT AS deleted_flg, (file_date + 1)::TIMESTAMP AS start_dttm,
    coalesce((
        SELECT min(later.file_date) FROM changes AS later
        WHERE later.terminal_city = this.terminal_city AND later.terminal_type = this.terminal_type
            AND later.file_date > this.file_date AND later.old_count IS NOT NULL
    ), DATE '5999-12-31') || ' 23:59:59' AS end_dttm
FROM changes AS this
