-- uses: client_links
WITH RECURSIVE reachable (origin, client_id) AS (
    SELECT client_id, client_id FROM bank_clients WHERE client_id IS NOT NULL
    UNION
    SELECT origin, linked_id FROM reachable JOIN client_links USING (client_id)
)
SELECT origin AS client_id, min(reachable.client_id) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY origin
