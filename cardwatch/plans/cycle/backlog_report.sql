-- uses: ordered_rows, current_terminals, blacklist_history, card_holders, reported_holders
WITH moves AS (
    SELECT card_num, transaction_date, 'в разных городах в течение одного часа' AS event_type
    FROM ordered_rows LEFT JOIN current_terminals ON terminal = terminal_id
    WINDOW card AS (PARTITION BY card_num ORDER BY place)
    QUALIFY terminal_city <> lag(terminal_city) OVER card
        AND transaction_date <= lag(transaction_date) OVER card + INTERVAL 1 HOUR
), attempts AS (
    SELECT *, coalesce(amount > lag(amount) OVER (PARTITION BY card_num, oper_type ORDER BY place), false) AS rose
    FROM ordered_rows WHERE oper_type <> 'DEPOSIT'
), probes AS (
    SELECT card_num, transaction_date, '4 убывающие транзакции с одной успешной в течение 20 минут' AS event_type
    FROM attempts
    WINDOW recent AS (PARTITION BY card_num ORDER BY place ROWS 3 PRECEDING)
    QUALIFY list(oper_result IS NOT DISTINCT FROM 'SUCCESS') OVER recent = [false, false, false, true]
        AND bool_and(rose) OVER recent AND transaction_date <= first(transaction_date) OVER recent + INTERVAL 20 MINUTE
), offences AS (
    SELECT transaction_date, passport_num, full_name, phone, unnest([
        if(transaction_date >= passport_valid_to + 1, 'просроченный паспорт', NULL),
        if(transaction_date < entry_date + 1, 'заблокированный паспорт', NULL),
        if(transaction_date >= account_valid_to + 1, 'не действующий договор', NULL)
    ]) AS event_type
    FROM ordered_rows
    JOIN card_holders USING (card_num)
    LEFT JOIN blacklist_history ON passport = passport_num AND deleted_flg = 0 AND end_dttm = '5999-12-31 23:59:59'
), alerts (event_dt, passport, fio, phone, event_type) AS (
    SELECT min(transaction_date), passport_num, full_name, phone, event_type
    FROM offences WHERE event_type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT transaction_date, passport_num, full_name, phone, event_type
    FROM (SELECT *, 'city_change' AS rule_name FROM moves UNION ALL SELECT *, 'amount_probing' FROM probes)
    LEFT JOIN reported_holders USING (card_num, rule_name)
    WHERE withheld IS NOT TRUE
)
SELECT *, (SELECT max(file_date) + 1 FROM card_transactions)::TIMESTAMP AS report_dt FROM alerts
