SELECT *
FROM terminal_snapshots
WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY terminal_id, file_date
    ORDER BY terminal_type DESC NULLS LAST, terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST
) = 1
