-- uses: sequence_hits, current_terminals
SELECT terminal_city,
    row_number() OVER (
        PARTITION BY terminal_city ORDER BY card_count DESC, city_hits + probing_hits DESC, terminal_id
    )::INT AS city_rank,
    terminal_id, card_count, city_hits, probing_hits
FROM (
    SELECT terminal_city, terminal_id, count(DISTINCT card_num) AS card_count,
        count(*) FILTER (rule_name = 'city_change') AS city_hits,
        count(*) FILTER (rule_name = 'amount_probing') AS probing_hits
    FROM sequence_hits JOIN current_terminals ON terminal = terminal_id
    WHERE rule_name <> 'amount_falling' AND terminal_city IS NOT NULL
    GROUP BY ALL
)
QUALIFY city_rank <= 5
