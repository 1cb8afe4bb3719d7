WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS shared FROM bank_clients
    UNION
    SELECT client_id, 'phone', phone FROM bank_clients
), linking AS (
    SELECT * FROM held WHERE client_id IS NOT NULL AND shared <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, shared) <= 20
)
SELECT DISTINCT one.client_id, other.client_id AS linked_id
FROM linking AS one JOIN linking AS other USING (kind, shared)
