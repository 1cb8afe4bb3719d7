SELECT transaction_id, is_fraud
FROM case_reviews
WHERE transaction_id IS NOT NULL AND is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
