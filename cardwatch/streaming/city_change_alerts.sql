-- uses: ordered_rows, listed_cities
SELECT card_num, transaction_id, transaction_date AS event_dt, city, lag(transaction_date) OVER card AS previous_dt,
    lag(city) OVER card AS previous_city
FROM ordered_rows LEFT JOIN listed_cities USING (terminal, file_date)
WHERE card_num IS NOT NULL AND transaction_date::DATE = file_date
WINDOW card AS (PARTITION BY card_num ORDER BY place)
QUALIFY city <> previous_city AND event_dt <= previous_dt + INTERVAL 1 HOUR
