-- uses: sequence_alerts
SELECT * EXCLUDE (rule_name) FROM sequence_alerts WHERE rule_name = 'amount_falling'
