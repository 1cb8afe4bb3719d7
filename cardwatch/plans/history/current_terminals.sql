-- uses: terminals_history
SELECT terminal_id, terminal_type, terminal_city, terminal_address, start_dttm
FROM terminals_history
WHERE deleted_flg = 0 AND end_dttm::TIMESTAMP > (SELECT max(file_date) + 1 FROM terminal_snapshots)
