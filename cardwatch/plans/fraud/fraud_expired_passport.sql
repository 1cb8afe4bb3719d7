-- uses: first_offences
SELECT after_passport_expiry AS event_dt, passport, fio, phone, 'просроченный паспорт' AS event_type, report_dt
FROM first_offences
WHERE event_dt IS NOT NULL
