-- uses: card_holders
WITH documents AS (
    SELECT card_num, unnest(['passport', 'account']) AS kind, unnest([passport_num, account]) AS document_num,
        unnest([passport_valid_to, account_valid_to]) AS valid_to,
        (SELECT max(file_date) FROM card_transactions) AS today
    FROM card_holders
)
SELECT kind, document_num, valid_to, (valid_to - today)::INT AS days_left, count(DISTINCT card_num) AS card_count,
    max(transaction_date) AS last_used_at
FROM documents JOIN card_transactions USING (card_num)
WHERE transaction_date IS NOT NULL AND document_num IS NOT NULL AND valid_to BETWEEN today AND today + 30
GROUP BY ALL
