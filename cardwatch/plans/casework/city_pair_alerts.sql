-- uses: city_moves, verdicts
SELECT least(city, previous_city) AS first_city, greatest(city, previous_city) AS second_city, count(*) AS hit_count,
    count(DISTINCT card_num) AS card_count, floor(min(gap_seconds))::BIGINT AS shortest_gap_seconds,
    count(is_fraud) AS reviewed, count(*) FILTER (is_fraud) AS confirmed,
    lower(trim(first_city, ' ')) = lower(trim(second_city, ' ')) AS spelt_apart
FROM city_moves
LEFT JOIN verdicts USING (transaction_id)
WHERE gap_seconds <= 3600
GROUP BY first_city, second_city
