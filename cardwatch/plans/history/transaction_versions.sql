SELECT * EXCLUDE (file_date), (file_date + 1)::TIMESTAMP AS create_dttm,
    coalesce((
        SELECT min(later.file_date) FROM card_transactions AS later
        WHERE later.transaction_id = this.transaction_id AND later.file_date > this.file_date
            AND later.transaction_date IS NOT NULL
    ), DATE '5999-12-31') || ' 23:59:59' AS update_dttm,
    false AS fraud_processed
FROM card_transactions AS this
WHERE transaction_date IS NOT NULL
