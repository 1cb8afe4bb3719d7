-- uses: terminal_snapshot_diff, current_rows
WITH absences AS (
    SELECT terminal_id, terminal_city, file_date AS delisted_on, (
        SELECT min(listed.file_date) FROM terminal_snapshots AS listed
        WHERE listed.terminal_id = deleted.terminal_id AND listed.file_date > deleted.file_date
    ) AS relisted_on
    FROM terminal_snapshot_diff AS deleted
    WHERE change_type = 'D'
)
SELECT absences.*, count(transaction_id) AS operation_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum,
    max(transaction_date) AS last_used_at
FROM absences
LEFT JOIN current_rows
    ON terminal = terminal_id AND transaction_date >= delisted_on
        AND transaction_date < coalesce(relisted_on, 'infinity')
GROUP BY ALL
