SELECT *
FROM card_transactions
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY file_date DESC, transaction_date DESC, amount DESC NULLS LAST, card_num DESC NULLS LAST,
        oper_type DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST
) = 1
