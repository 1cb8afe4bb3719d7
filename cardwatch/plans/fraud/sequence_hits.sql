-- uses: city_moves, recent_attempts
SELECT 'city_change' AS rule_name, transaction_id, transaction_date, card_num, terminal, file_date
FROM city_moves
WHERE gap_seconds <= 3600
UNION ALL
SELECT if(moves[4] = 'up', 'amount_probing', 'amount_falling'), transaction_id, transaction_date, card_num, terminal,
    file_date
FROM recent_attempts
WHERE successes = [false, false, false, true] AND seconds <= 1200
    AND (moves = ['up', 'up', 'up', 'up'] OR moves[2:] = ['down', 'down', 'down'])
