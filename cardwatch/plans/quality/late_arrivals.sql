WITH firsts AS (
    SELECT transaction_date::DATE AS event_date, (file_date - event_date)::INT AS delay_days
    FROM card_transactions WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_date, transaction_date) = 1
)
SELECT DISTINCT event_date, delay_days, count(*) OVER (PARTITION BY event_date, delay_days) AS id_count,
    cume_dist() OVER (PARTITION BY event_date ORDER BY delay_days) AS arrived_share
FROM firsts
