-- uses: ordered_rows
WITH gaps AS (
    SELECT *, epoch(transaction_date - lag(transaction_date) OVER (PARTITION BY card_num ORDER BY place)) AS gap_seconds
    FROM ordered_rows
    WHERE card_num IS NOT NULL AND transaction_date::DATE BETWEEN file_date - 2 AND file_date
)
SELECT card_num, min(transaction_date) AS started_at, max(transaction_date) AS ended_at, count(*) AS operation_count,
    count(*) FILTER (oper_result = 'REJECT') AS decline_count,
    coalesce(sum(amount) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount
FROM (
    SELECT *, count(*) FILTER (gap_seconds > 1200) OVER (PARTITION BY card_num ORDER BY place) AS session_no FROM gaps
)
GROUP BY card_num, session_no
