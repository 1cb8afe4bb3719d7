-- uses: daily_report
SELECT *, rank() OVER (ORDER BY event_dt DESC, event_type) AS report_rank FROM daily_report
