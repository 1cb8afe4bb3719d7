-- uses: rows_with_holders
SELECT passport_num AS passport, full_name AS fio, phone, (file_date + 1)::TIMESTAMP AS report_dt,
    min(transaction_date) FILTER (transaction_date >= passport_valid_to + 1) AS after_passport_expiry,
    min(transaction_date) FILTER (transaction_date >= account_valid_to + 1) AS after_account_expiry,
    min(transaction_date) FILTER (transaction_date < blacklist_date + 1) AS until_list_date,
    min(transaction_date) FILTER (transaction_date >= blacklist_date) AS since_list_date
FROM rows_with_holders
GROUP BY ALL
