-- uses: card_holders
WITH lists AS (
    SELECT passport, max(entry_date) AS entry_date, file_date AS list_date FROM blacklist_snapshots GROUP BY ALL
)
SELECT transaction_id, transaction_date, card_num, amount, file_date, passport, entry_date, list_date
FROM card_transactions
ASOF JOIN (SELECT DISTINCT list_date FROM lists) ON file_date >= list_date
JOIN (SELECT DISTINCT card_num, passport_num AS passport FROM card_holders) USING (card_num)
JOIN lists USING (passport, list_date)
WHERE transaction_date IS NOT NULL
