-- uses: terminals_history, blacklist_history, transaction_versions, daily_report
SELECT table_name, loaded_at::DATE - 1 AS file_date, count(*) AS row_count,
    sum((ends = '5999-12-31 23:59:59')::INT)::BIGINT AS open_count,
    if(table_name = 'transactions', 0, NULL)::BIGINT AS unscored_count
FROM (
    SELECT 'terminals_hist' AS table_name, start_dttm AS loaded_at, end_dttm AS ends FROM terminals_history
    UNION ALL SELECT 'passport_blacklist_hist', start_dttm, end_dttm FROM blacklist_history
    UNION ALL SELECT 'transactions', create_dttm, update_dttm FROM transaction_versions
    UNION ALL SELECT 'fraud_report', report_dt, NULL FROM daily_report
)
GROUP BY table_name, loaded_at
