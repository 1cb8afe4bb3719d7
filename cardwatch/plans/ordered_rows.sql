-- Dated rows, numbered in the order that every sequence of a card follows.
SELECT *, row_number() OVER (
    ORDER BY transaction_date, transaction_id NULLS FIRST, amount NULLS FIRST, card_num NULLS FIRST,
        oper_type NULLS FIRST, oper_result NULLS FIRST, terminal NULLS FIRST, file_date
) AS place
FROM card_transactions
WHERE transaction_date IS NOT NULL
