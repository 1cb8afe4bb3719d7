-- uses: first_offences
SELECT until_list_date AS event_dt, passport, fio, phone, 'заблокированный паспорт' AS event_type, report_dt
FROM first_offences
WHERE event_dt IS NOT NULL
