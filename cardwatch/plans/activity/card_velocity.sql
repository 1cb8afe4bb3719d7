-- uses: current_rows
SELECT transaction_id, card_num, transaction_date, count(*) OVER last_hour AS count_1h,
    count(*) FILTER (oper_result = 'REJECT') OVER last_hour AS declines_1h, count(*) OVER last_day AS count_24h,
    coalesce(
        sum(amount) FILTER (oper_result = 'SUCCESS' AND oper_type <> 'DEPOSIT') OVER last_day, 0
    )::DECIMAL(28, 2) AS spent_24h
FROM current_rows
WHERE card_num IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_num ORDER BY transaction_date RANGE INTERVAL 1 HOUR PRECEDING),
    last_day AS (PARTITION BY card_num ORDER BY transaction_date RANGE INTERVAL 24 HOUR PRECEDING)
