-- uses: rows_with_holders
SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_date, account,
    account_valid_to, client, full_name, passport_num, passport_valid_to, terminal_type, city AS terminal_city,
    blacklist_date
FROM rows_with_holders
