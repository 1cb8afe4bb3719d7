-- uses: current_rows
SELECT *, (sum(inflow - outflow) OVER (PARTITION BY account ORDER BY event_date))::DECIMAL(28, 2) AS running_net
FROM (
    SELECT account, transaction_date::DATE AS event_date, count(*) AS operation_count,
        sum(if(oper_type = 'DEPOSIT', amount, 0))::DECIMAL(28, 2) AS inflow,
        sum(if(oper_type = 'DEPOSIT', 0, amount))::DECIMAL(28, 2) AS outflow
    FROM current_rows
    JOIN (SELECT card_num, max(account) AS account FROM cards GROUP BY card_num) USING (card_num)
    WHERE oper_result = 'SUCCESS' AND amount IS NOT NULL AND oper_type IS NOT NULL AND account IS NOT NULL
    GROUP BY ALL
)
