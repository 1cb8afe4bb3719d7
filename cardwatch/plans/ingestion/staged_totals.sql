SELECT table_name, file_date, count(*) AS row_count, count(DISTINCT id) AS key_count,
    sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM (
    SELECT 'tmp_transactions' AS table_name, file_date, transaction_id AS id, amount FROM card_transactions
    UNION ALL
    SELECT 'tmp_terminals', file_date, terminal_id, NULL FROM terminal_snapshots
    QUALIFY file_date = max(file_date) OVER ()
    UNION ALL
    SELECT 'tmp_passport_blacklist', file_date, passport, NULL FROM blacklist_snapshots
    QUALIFY file_date = max(file_date) OVER ()
)
GROUP BY ALL
