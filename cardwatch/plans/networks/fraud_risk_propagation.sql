-- uses: verdicts
WITH RECURSIVE visits AS (
    SELECT DISTINCT card_num, terminal FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL
), links (kind, node_id, other_kind, other_id) AS (
    SELECT 'card', card_num, 'terminal', terminal FROM visits
    UNION ALL
    SELECT 'terminal', terminal, 'card', card_num FROM visits
), sources AS (
    SELECT card_num FROM card_transactions JOIN verdicts USING (transaction_id) WHERE is_fraud
    INTERSECT
    SELECT card_num FROM visits
), nodes AS (
    SELECT kind, node_id, count(*) AS degree,
        if(kind = 'card' AND node_id IN (FROM sources), 1 / (SELECT count(*) FROM sources), 0) AS base
    FROM links GROUP BY kind, node_id
), scores AS (
    SELECT 0 AS step, kind, node_id, degree, base AS risk FROM nodes
    UNION ALL
    SELECT step + 1, nodes.kind, nodes.node_id, nodes.degree, 0.15 * base + 0.85 * sum(risk / scores.degree)
    FROM scores
    JOIN links USING (kind, node_id)
    JOIN nodes ON nodes.kind = other_kind AND nodes.node_id = other_id
    WHERE step < 10
    GROUP BY step, nodes.kind, nodes.node_id, nodes.degree, base
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
