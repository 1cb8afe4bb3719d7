-- uses: sequence_hits, current_rows, terminals_history
WITH corrected AS (
    SELECT * REPLACE (transaction_date::DATE AS file_date) FROM current_rows
), attempts AS (
    SELECT *, coalesce(amount > lag(amount) OVER same_type, false) AS rose
    FROM corrected WHERE oper_type <> 'DEPOSIT'
    WINDOW same_type AS (PARTITION BY file_date, card_num, oper_type ORDER BY transaction_date, transaction_id)
), moves AS (
    SELECT 'city_change' AS rule_name, transaction_id
    FROM corrected
    LEFT JOIN terminals_history
        ON terminal = terminal_id AND deleted_flg = 0 AND start_dttm <= file_date + 1
            AND file_date + 1 < end_dttm::TIMESTAMP
    WINDOW card_day AS (PARTITION BY file_date, card_num ORDER BY transaction_date, transaction_id)
    QUALIFY terminal_city <> lag(terminal_city) OVER card_day
        AND transaction_date <= lag(transaction_date) OVER card_day + INTERVAL 1 HOUR
), probes AS (
    SELECT 'amount_probing' AS rule_name, transaction_id
    FROM attempts
    WINDOW recent AS (PARTITION BY file_date, card_num ORDER BY transaction_date, transaction_id ROWS 3 PRECEDING)
    QUALIFY list(oper_result IS NOT DISTINCT FROM 'SUCCESS') OVER recent = [false, false, false, true]
        AND bool_and(rose) OVER recent AND transaction_date <= first(transaction_date) OVER recent + INTERVAL 20 MINUTE
), reported AS (
    SELECT DISTINCT rule_name, transaction_id
    FROM sequence_hits WHERE rule_name <> 'amount_falling' AND transaction_id IS NOT NULL
)
SELECT rule_name, transaction_id,
    CASE WHEN reported.rule_name IS NULL THEN 'added' WHEN restated.rule_name IS NULL THEN 'withdrawn'
        ELSE 'confirmed' END AS status
FROM reported
FULL JOIN (FROM moves UNION ALL FROM probes) AS restated USING (rule_name, transaction_id)
