-- uses: located_rows
-- Builds the whole timeline that each run sees.
SELECT file_date, card_num, transaction_id, transaction_date AS event_dt, city,
    lag(transaction_date) OVER seen AS previous_dt, lag(city) OVER seen AS previous_city,
    lag(file_date) OVER seen AS previous_file_date
FROM located_rows
JOIN (SELECT DISTINCT card_num, file_date AS run_date FROM located_rows) USING (card_num)
WHERE file_date <= run_date
WINDOW seen AS (PARTITION BY card_num, run_date ORDER BY place)
QUALIFY file_date = run_date AND city <> previous_city AND event_dt <= previous_dt + INTERVAL 1 HOUR
