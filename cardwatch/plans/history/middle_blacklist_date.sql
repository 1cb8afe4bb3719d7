SELECT file_date
FROM blacklist_snapshots
GROUP BY file_date
QUALIFY row_number() OVER (ORDER BY file_date) = ceil(count(*) OVER () / 2)
