SELECT terminal, period_start, count(*) AS operation_count, count(*) FILTER (oper_result = 'REJECT') AS decline_count,
    count(DISTINCT card_num) FILTER (oper_result = 'REJECT') AS declined_cards
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, transaction_date) - to_minutes(unnest([0, 5])) AS period_start
    FROM card_transactions
    WHERE terminal IS NOT NULL AND transaction_date::DATE BETWEEN file_date - 2 AND file_date
)
GROUP BY terminal, period_start
HAVING declined_cards >= 3
