-- uses: daily_report
WITH alerts AS (
    SELECT *, report_dt::DATE - (dense_rank() OVER (PARTITION BY passport ORDER BY report_dt))::INT AS streak
    FROM (SELECT DISTINCT * FROM daily_report WHERE passport IS NOT NULL)
), offenders AS (
    SELECT passport, count(*) AS alert_count, count(DISTINCT report_dt) AS day_count,
        count(DISTINCT event_type)::INT AS rule_count, list(DISTINCT event_type ORDER BY event_type) AS event_types,
        max(streak_days) AS longest_streak, max(event_dt) AS last_event
    FROM (SELECT *, count(DISTINCT report_dt) OVER (PARTITION BY passport, streak) AS streak_days FROM alerts)
    GROUP BY passport
)
SELECT *, row_number() OVER (ORDER BY rule_count DESC, day_count DESC, alert_count DESC, passport) AS queue_position
FROM offenders
