-- uses: terminal_listings, terminals_history
SELECT *
FROM (
    SELECT file_date, terminal_id, unnest(['terminal_type', 'terminal_city', 'terminal_address']) AS column_name,
        unnest([listed.terminal_type, listed.terminal_city, listed.terminal_address]) AS snapshot_value,
        unnest([kept.terminal_type, kept.terminal_city, kept.terminal_address]) AS history_value, start_dttm
    FROM terminal_listings AS listed JOIN terminals_history AS kept USING (terminal_id)
    WHERE deleted_flg = 0 AND start_dttm <= file_date + 1 AND file_date + 1 < end_dttm::TIMESTAMP
)
WHERE snapshot_value IS DISTINCT FROM history_value
