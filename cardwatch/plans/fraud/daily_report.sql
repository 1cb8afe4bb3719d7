-- uses: fraud_expired_passport, fraud_blacklisted_passport, fraud_expired_account, sequence_alerts
SELECT * EXCLUDE (rule_name, transaction_id, card_num) FROM sequence_alerts WHERE rule_name <> 'amount_falling'
UNION ALL FROM fraud_expired_passport
UNION ALL FROM fraud_blacklisted_passport
UNION ALL FROM fraud_expired_account
