-- uses: ordered_rows
SELECT card_num, transaction_id, transaction_date AS event_dt, amount, first(transaction_date) OVER recent AS first_dt
FROM (
    SELECT *, coalesce(amount > lag(amount) OVER (PARTITION BY card_num, oper_type ORDER BY place), false) AS rose
    FROM ordered_rows
    WHERE card_num IS NOT NULL AND oper_type <> 'DEPOSIT' AND transaction_date::DATE = file_date
)
WINDOW recent AS (PARTITION BY card_num ORDER BY place ROWS 3 PRECEDING)
QUALIFY list(oper_result IS NOT DISTINCT FROM 'SUCCESS') OVER recent = [false, false, false, true]
    AND bool_and(rose) OVER recent AND event_dt <= first_dt + INTERVAL 20 MINUTE
