-- uses: ordered_rows, terminal_listings
WITH placed AS (
    SELECT ordered_rows.*, terminal_city AS city
    FROM ordered_rows
    ASOF LEFT JOIN (SELECT DISTINCT file_date AS listed_on FROM terminal_snapshots)
        ON transaction_date::DATE >= listed_on
    LEFT JOIN terminal_listings ON terminal = terminal_id AND terminal_listings.file_date = listed_on
    WHERE card_num IS NOT NULL
)
SELECT file_date, card_num, transaction_id, transaction_date AS event_dt, city,
    lag(transaction_date) OVER card_day AS previous_dt, lag(city) OVER card_day AS previous_city
FROM placed
WINDOW card_day AS (PARTITION BY file_date, card_num ORDER BY place)
QUALIFY city <> previous_city AND event_dt <= previous_dt + INTERVAL 1 HOUR
