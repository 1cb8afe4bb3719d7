-- uses: current_rows
SELECT *
FROM current_rows
JOIN (
    SELECT transaction_id, min(file_date) AS first_file_date, count(*) AS delivery_count
    FROM card_transactions WHERE transaction_date IS NOT NULL GROUP BY transaction_id
) USING (transaction_id)
