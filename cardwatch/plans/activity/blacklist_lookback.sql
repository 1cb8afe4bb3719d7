-- uses: current_rows
WITH listed AS (
    SELECT regexp_replace(passport, '[^0-9]', '', 'g') AS passport_digits, min(entry_date) AS entry_date
    FROM blacklist_snapshots
    WHERE file_date = (SELECT max(file_date) FROM blacklist_snapshots) AND passport_digits <> ''
        AND entry_date IS NOT NULL
    GROUP BY ALL
), their_cards AS (
    SELECT DISTINCT passport_digits, entry_date, card_num
    FROM listed
    JOIN bank_clients ON regexp_replace(passport_num, '[^0-9]', '', 'g') = passport_digits
    LEFT JOIN accounts ON client = client_id
    LEFT JOIN cards USING (account)
)
SELECT passport_digits, entry_date, count(DISTINCT card_num) AS card_count,
    coalesce(sum(amount) FILTER (transaction_date < entry_date), 0)::DECIMAL(28, 2) AS amount_before,
    coalesce(sum(amount) FILTER (transaction_date >= entry_date), 0)::DECIMAL(28, 2) AS amount_since,
    max(transaction_date) AS last_spent_at
FROM their_cards
LEFT JOIN (FROM current_rows WHERE oper_result = 'SUCCESS' AND oper_type <> 'DEPOSIT') USING (card_num)
GROUP BY passport_digits, entry_date
