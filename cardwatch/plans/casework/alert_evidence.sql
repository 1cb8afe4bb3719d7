-- uses: sequence_hits, current_rows
SELECT card_num, event_dt, transaction_id, transaction_date, amount, oper_type, oper_result, terminal
FROM (SELECT DISTINCT card_num, transaction_date AS event_dt FROM sequence_hits WHERE rule_name = 'amount_probing')
JOIN current_rows USING (card_num)
WHERE abs(epoch(transaction_date - event_dt)) <= 1800
