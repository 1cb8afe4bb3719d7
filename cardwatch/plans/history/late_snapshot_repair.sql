-- uses: blacklist_history, middle_blacklist_date
WITH RECURSIVE on_time AS (
    SELECT * FROM blacklist_snapshots ANTI JOIN middle_blacklist_date USING (file_date)
), days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS day_no FROM on_time GROUP BY file_date
), listings AS (
    SELECT passport, file_date, max(entry_date) AS entry_date FROM on_time WHERE passport IS NOT NULL GROUP BY ALL
), states AS (
    SELECT DISTINCT 0::BIGINT AS day_no, NULL::DATE AS file_date, passport, NULL::DATE AS was, NULL::DATE AS became
    FROM listings
    UNION ALL
    SELECT days.day_no, days.file_date, state.passport, state.became,
        if(listed.passport IS NULL, NULL, coalesce(listed.entry_date, state.became))
    FROM states AS state
    JOIN days ON days.day_no = state.day_no + 1
    LEFT JOIN listings AS listed ON listed.passport = state.passport AND listed.file_date = days.file_date
), changes AS (
    SELECT * FROM states WHERE was IS DISTINCT FROM became
), unrepaired AS (
    SELECT passport, coalesce(became, was) AS entry_date, (became IS NULL)::INT AS deleted_flg,
        (file_date + 1)::TIMESTAMP AS start_dttm,
        coalesce((
            SELECT min(later.file_date) FROM changes AS later
            WHERE later.passport = this.passport AND later.file_date > this.file_date AND later.was IS NOT NULL
        ), DATE '5999-12-31') || ' 23:59:59' AS end_dttm
    FROM changes AS this
)
SELECT passport, start_dttm, if(unrepaired.end_dttm IS NULL, 'added', 'changed') AS action,
    repaired.entry_date, repaired.deleted_flg, repaired.end_dttm
FROM (SELECT * FROM blacklist_history EXCEPT SELECT * FROM unrepaired) AS repaired
LEFT JOIN unrepaired USING (passport, start_dttm)
UNION ALL
SELECT passport, start_dttm, 'removed', entry_date, deleted_flg, end_dttm
FROM unrepaired ANTI JOIN blacklist_history USING (passport, start_dttm)
