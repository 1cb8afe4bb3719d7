-- uses: sequence_hits, reported_holders
SELECT rule_name, transaction_date AS event_dt, passport_num AS passport, full_name AS fio, phone,
    if(
        rule_name = 'city_change',
        'в разных городах в течение одного часа',
        '4 убывающие транзакции с одной успешной в течение 20 минут'
    ) AS event_type,
    (file_date + 1)::TIMESTAMP AS report_dt, transaction_id, card_num
FROM sequence_hits
LEFT JOIN reported_holders USING (card_num, rule_name)
WHERE withheld IS NOT TRUE
