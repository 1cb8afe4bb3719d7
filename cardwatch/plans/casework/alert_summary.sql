-- uses: daily_report
SELECT ['day_rule', 'day', 'rule', 'total'][grouping(report_date, event_type) + 1] AS level, report_date, event_type,
    count(*) AS alert_count, count(DISTINCT passport) AS passport_count,
    count(*) FILTER (passport IS NULL) AS unidentified_count, min(event_dt) AS first_event, max(event_dt) AS last_event
FROM (SELECT *, report_dt::DATE AS report_date FROM daily_report)
GROUP BY CUBE (report_date, event_type)
