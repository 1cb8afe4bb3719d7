-- uses: terminal_snapshot_diff
SELECT terminal_id, terminal_type, terminal_city, terminal_address, (change_type = 'D')::INT AS deleted_flg,
    (file_date + 1)::TIMESTAMP AS start_dttm,
    coalesce((
        SELECT min(later.file_date) FROM terminal_snapshot_diff AS later
        WHERE later.terminal_id = this.terminal_id AND later.file_date > this.file_date AND later.change_type <> 'I'
    ), DATE '5999-12-31') || ' 23:59:59' AS end_dttm
FROM terminal_snapshot_diff AS this
