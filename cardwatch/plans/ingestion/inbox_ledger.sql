-- uses: named_deliveries
SELECT delivery_id, file_path, feed, file_date,
    CASE
        WHEN feed IS NULL THEN 'ignored'
        WHEN row_number() OVER path = 1 THEN 'ingested'
        WHEN file_bytes = first(file_bytes) OVER path THEN 'repeat'
        ELSE 'conflict'
    END AS status,
    octet_length(file_bytes) AS size_bytes
FROM named_deliveries
WINDOW path AS (PARTITION BY file_path ORDER BY arrived_at, delivery_id)
