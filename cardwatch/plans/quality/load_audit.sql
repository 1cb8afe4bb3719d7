-- uses: transaction_versions
WITH first_loads AS (
    SELECT transaction_id, min(file_date) AS first_date
    FROM card_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT file_date, count(*) AS rows_received, count(*) FILTER (transaction_date IS NULL) AS rows_rejected,
    count(transaction_date) AS rows_loaded,
    coalesce(sum(amount) FILTER (transaction_date IS NOT NULL), 0)::DECIMAL(28, 2) AS amount_loaded,
    count(DISTINCT transaction_id) FILTER (transaction_date IS NOT NULL AND first_date = file_date) AS new_ids,
    count(DISTINCT transaction_id) FILTER (transaction_date IS NOT NULL AND first_date < file_date) AS resent_ids,
    (SELECT count(*) FROM transaction_versions WHERE update_dttm = file_date || ' 23:59:59') AS versions_closed
FROM card_transactions LEFT JOIN first_loads USING (transaction_id)
GROUP BY file_date
