WITH unmatched AS (
    SELECT 'card' AS kind, card_num AS key_value, amount, file_date
    FROM card_transactions ANTI JOIN cards USING (card_num)
    UNION ALL
    SELECT 'terminal', terminal, amount, file_date
    FROM card_transactions
    ASOF LEFT JOIN (SELECT DISTINCT file_date AS listed_on FROM terminal_snapshots) ON file_date >= listed_on
    ANTI JOIN terminal_snapshots AS listed ON terminal = terminal_id AND listed.file_date = listed_on
)
SELECT kind, key_value, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_sum,
    min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM unmatched
WHERE key_value IS NOT NULL
GROUP BY ALL
