-- uses: city_moves
WITH grid AS (
    SELECT file_date, unnest([5, 15, 30, 60, 120, 240]) AS limit_minutes FROM card_transactions GROUP BY file_date
)
SELECT limit_minutes, grid.file_date, count(gap_seconds) AS hit_count, count(DISTINCT card_num) AS card_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum
FROM grid
LEFT JOIN city_moves ON city_moves.file_date = grid.file_date AND gap_seconds <= 60 * limit_minutes
GROUP BY ALL
