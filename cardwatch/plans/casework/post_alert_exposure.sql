-- uses: sequence_hits, current_rows
WITH flagged AS (
    SELECT card_num, transaction_date AS event_dt, (file_date + 1)::TIMESTAMP AS report_dt
    FROM sequence_hits WHERE rule_name <> 'amount_falling' AND card_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_num ORDER BY file_date, transaction_date) = 1
)
SELECT flagged.*,
    count(*) FILTER (transaction_date < report_dt) AS waiting_count,
    coalesce(sum(amount) FILTER (transaction_date < report_dt), 0)::DECIMAL(28, 2) AS waiting_amount,
    count(*) FILTER (transaction_date >= report_dt) AS later_count,
    coalesce(sum(amount) FILTER (transaction_date >= report_dt), 0)::DECIMAL(28, 2) AS later_amount
FROM flagged
LEFT JOIN current_rows ON current_rows.card_num = flagged.card_num AND transaction_date > event_dt
    AND oper_result = 'SUCCESS' AND oper_type <> 'DEPOSIT'
GROUP BY ALL
