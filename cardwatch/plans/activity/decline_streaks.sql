-- uses: current_rows
WITH numbered AS (
    SELECT *, row_number() OVER card AS place,
        count(*) FILTER (oper_result IS DISTINCT FROM 'REJECT') OVER card AS streak,
        lead(oper_result) OVER card AS following_result, lead(amount) OVER card AS following_amount
    FROM current_rows WHERE card_num IS NOT NULL
    WINDOW card AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id)
)
SELECT card_num, first(transaction_id ORDER BY place) AS first_id, min(transaction_date) AS started_at,
    max(transaction_date) AS ended_at, count(*) AS decline_count, count(DISTINCT terminal) AS terminal_count,
    last(following_result ORDER BY place) AS next_result, last(following_amount ORDER BY place) AS next_amount
FROM numbered
WHERE oper_result = 'REJECT'
GROUP BY card_num, streak
HAVING count(*) >= 3
