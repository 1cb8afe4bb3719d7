-- uses: sequence_hits, verdicts
WITH flagged_ids AS (
    SELECT rule_name, transaction_id FROM sequence_hits UNION SELECT 'any_rule', transaction_id FROM sequence_hits
), counts AS (
    SELECT rule_name, count(transaction_id) AS flagged, count(is_fraud) AS reviewed,
        count(*) FILTER (is_fraud) AS confirmed
    FROM (SELECT unnest(['city_change', 'amount_probing', 'amount_falling', 'any_rule']) AS rule_name)
    LEFT JOIN flagged_ids USING (rule_name)
    LEFT JOIN verdicts USING (transaction_id)
    GROUP BY rule_name
)
SELECT *, confirmed / nullif(reviewed, 0) AS precision_rate,
    confirmed / (
        SELECT nullif(count(*), 0) FROM verdicts SEMI JOIN card_transactions USING (transaction_id) WHERE is_fraud
    ) AS recall_rate
FROM counts
