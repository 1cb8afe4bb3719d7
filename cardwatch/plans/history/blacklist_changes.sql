WITH RECURSIVE days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS day_no FROM blacklist_snapshots GROUP BY file_date
), listings AS (
    SELECT passport, file_date, max(entry_date) AS entry_date
    FROM blacklist_snapshots WHERE passport IS NOT NULL GROUP BY passport, file_date
), states AS (
    SELECT DISTINCT 0::BIGINT AS day_no, NULL::DATE AS file_date, passport,
        NULL::DATE AS old_entry_date, NULL::DATE AS new_entry_date
    FROM listings
    UNION ALL
    SELECT days.day_no, days.file_date, state.passport, state.new_entry_date,
        if(listed.passport IS NULL, NULL, coalesce(listed.entry_date, state.new_entry_date))
    FROM states AS state
    JOIN days ON days.day_no = state.day_no + 1
    LEFT JOIN listings AS listed ON listed.passport = state.passport AND listed.file_date = days.file_date
)
SELECT file_date, passport,
    CASE WHEN old_entry_date IS NULL THEN 'I' WHEN new_entry_date IS NULL THEN 'D' ELSE 'U' END AS change_type,
    old_entry_date, new_entry_date
FROM states
WHERE old_entry_date IS DISTINCT FROM new_entry_date
