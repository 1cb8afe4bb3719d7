-- uses: card_holders
SELECT card_num, passport_num, full_name, phone, rule_name,
    rule_name = 'amount_probing' AND count(*) OVER (PARTITION BY card_num, rule_name) > 1 AS withheld
FROM card_holders, unnest(['city_change', 'amount_probing', 'amount_falling']) AS rules (rule_name)
QUALIFY rule_name = 'amount_falling' OR 1 = row_number() OVER (
    PARTITION BY card_num, rule_name
    ORDER BY passport_num DESC NULLS LAST, full_name DESC NULLS LAST, phone DESC NULLS LAST
)
