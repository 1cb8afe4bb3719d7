-- uses: located_rows, card_holders, blacklist_history
SELECT located_rows.*, card_holders.* EXCLUDE (card_num), entry_date AS blacklist_date
FROM located_rows
LEFT JOIN card_holders USING (card_num)
LEFT JOIN blacklist_history
    ON passport = passport_num AND deleted_flg = 0 AND start_dttm <= file_date + 1
        AND file_date + 1 < end_dttm::TIMESTAMP
