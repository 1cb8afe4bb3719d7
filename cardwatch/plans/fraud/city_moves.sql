-- uses: located_rows
SELECT *, epoch(transaction_date - lag(transaction_date) OVER card_day) AS gap_seconds,
    lag(city) OVER card_day AS previous_city
FROM located_rows
WINDOW card_day AS (PARTITION BY file_date, card_num ORDER BY place)
QUALIFY city <> previous_city
