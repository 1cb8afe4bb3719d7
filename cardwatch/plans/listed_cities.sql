SELECT terminal_id AS terminal, file_date, max(terminal_city) AS city
FROM terminal_snapshots
GROUP BY terminal_id, file_date
