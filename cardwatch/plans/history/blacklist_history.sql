-- uses: blacklist_changes
SELECT passport, coalesce(new_entry_date, old_entry_date) AS entry_date, (change_type = 'D')::INT AS deleted_flg,
    (file_date + 1)::TIMESTAMP AS start_dttm,
    coalesce((
        SELECT min(later.file_date) FROM blacklist_changes AS later
        WHERE later.passport = this.passport AND later.file_date > this.file_date AND later.change_type <> 'I'
    ), DATE '5999-12-31') || ' 23:59:59' AS end_dttm
FROM blacklist_changes AS this
