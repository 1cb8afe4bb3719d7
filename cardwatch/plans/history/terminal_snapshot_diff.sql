-- uses: terminal_listings
WITH RECURSIVE days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS day_no FROM terminal_snapshots GROUP BY file_date
), states AS (
    SELECT DISTINCT 0::BIGINT AS day_no, NULL::DATE AS file_date, terminal_id, NULL::TEXT AS change_type, false AS live,
        NULL::TEXT AS terminal_type, NULL::TEXT AS terminal_city, NULL::TEXT AS terminal_address
    FROM terminal_listings
    UNION ALL
    SELECT days.day_no, days.file_date, state.terminal_id,
        CASE
            WHEN listed.terminal_id IS NULL THEN if(state.live, 'D', NULL)
            WHEN NOT state.live THEN 'I'
            WHEN listed.terminal_type <> state.terminal_type OR listed.terminal_city <> state.terminal_city
                OR listed.terminal_address <> state.terminal_address THEN 'U'
        END AS change,
        listed.terminal_id IS NOT NULL,
        if(change IN ('I', 'U'), listed.terminal_type, state.terminal_type),
        if(change IN ('I', 'U'), listed.terminal_city, state.terminal_city),
        if(change IN ('I', 'U'), listed.terminal_address, state.terminal_address)
    FROM states AS state
    JOIN days ON days.day_no = state.day_no + 1
    LEFT JOIN terminal_listings AS listed
        ON listed.terminal_id = state.terminal_id AND listed.file_date = days.file_date
)
SELECT file_date, change_type, terminal_id, terminal_type, terminal_city, terminal_address
FROM states
WHERE change_type IS NOT NULL
