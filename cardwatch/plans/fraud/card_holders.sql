SELECT card_num, cards.account, valid_to AS account_valid_to, cards.create_dt, cards.update_dt, client,
    format('{} {} {}', coalesce(last_name, ''), coalesce(first_name, ''), coalesce(patronymic, '')) AS full_name,
    date_of_birth, passport_num, passport_valid_to, phone
FROM cards
FULL JOIN accounts USING (account)
FULL JOIN bank_clients ON client = client_id
