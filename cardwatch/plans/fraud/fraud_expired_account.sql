-- uses: first_offences
SELECT after_account_expiry AS event_dt, passport, fio, phone, 'не действующий договор' AS event_type, report_dt
FROM first_offences
WHERE event_dt IS NOT NULL
