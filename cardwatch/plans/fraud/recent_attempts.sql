-- uses: ordered_rows
-- Each outgoing row with lists that describe it and up to three rows before it.
WITH attempts AS (
    SELECT *, lag(amount) OVER (PARTITION BY file_date, card_num, oper_type ORDER BY place) AS previous_amount
    FROM ordered_rows
    WHERE oper_type <> 'DEPOSIT'
)
SELECT *,
    list(
        CASE WHEN amount > previous_amount THEN 'up' WHEN amount < previous_amount THEN 'down' ELSE '' END
    ) OVER recent AS moves,
    list(oper_result IS NOT DISTINCT FROM 'SUCCESS') OVER recent AS successes,
    epoch(transaction_date - first(transaction_date) OVER recent) AS seconds
FROM attempts
WINDOW recent AS (PARTITION BY file_date, card_num ORDER BY place ROWS 3 PRECEDING)
