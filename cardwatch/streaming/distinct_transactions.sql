SELECT * EXCLUDE (file_date), min(file_date) AS file_date
FROM card_transactions
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
