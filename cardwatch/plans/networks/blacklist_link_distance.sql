-- uses: client_links, identity_rings
-- No shortest path is as long as its ring is large, which ends the walks.
WITH RECURSIVE walks (client_id, hops, source_client) AS (
    SELECT client_id, 0, client_id
    FROM bank_clients JOIN blacklist_snapshots ON passport = passport_num
    WHERE client_id IS NOT NULL AND file_date = (SELECT max(file_date) FROM blacklist_snapshots)
    UNION
    SELECT linked_id, hops + 1, source_client
    FROM walks JOIN client_links USING (client_id) JOIN identity_rings USING (client_id)
    WHERE hops < ring_size
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, source_client) = 1
