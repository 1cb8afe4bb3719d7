-- uses: terminal_listings
SELECT terminal_id, file_date, column_name, lag(file_date) OVER listings AS previous_date,
    lag(new_value) OVER listings AS old_value, new_value
FROM (
    SELECT terminal_id, file_date, unnest(['terminal_type', 'terminal_city', 'terminal_address']) AS column_name,
        unnest([terminal_type, terminal_city, terminal_address]) AS new_value
    FROM terminal_listings
)
WINDOW listings AS (PARTITION BY terminal_id, column_name ORDER BY file_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
