-- uses: current_rows, verdicts
WITH visits AS (
    SELECT *, min(transaction_date) FILTER (is_fraud) OVER (PARTITION BY card_num) AS defrauded_at
    FROM current_rows LEFT JOIN verdicts USING (transaction_id)
    WHERE card_num IS NOT NULL
), terminals AS (
    SELECT terminal, count(DISTINCT card_num) AS card_count,
        count(DISTINCT card_num) FILTER (transaction_date < defrauded_at) AS victim_count
    FROM visits WHERE terminal IS NOT NULL GROUP BY terminal HAVING card_count >= 5
)
SELECT *, victim_count / card_count AS victim_share,
    victim_share / nullif(sum(victim_count) OVER () / sum(card_count) OVER (), 0) AS lift
FROM terminals
