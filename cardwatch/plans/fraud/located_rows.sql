-- uses: ordered_rows, terminals_history
SELECT ordered_rows.*, terminal_type, terminal_city AS city
FROM ordered_rows
LEFT JOIN terminals_history
    ON terminal = terminal_id AND deleted_flg = 0 AND start_dttm <= file_date + 1
        AND file_date + 1 < end_dttm::TIMESTAMP
