"""Link client records that share a passport or phone number."""

from pyspark.sql import DataFrame

from cardwatch.functions.expressions import window
from cardwatch.operators.graphs import connected_components
from cardwatch.operators.grouping import aggregate_for_skew_join, aggregate_by
from cardwatch.operators.paths import find_nearest_source
from cardwatch.operators.skew import find_hot_keys, salted_join

# Identifiers shared by more clients than this are treated as placeholders and do not create links.
MAX_CLIENTS_PER_IDENTIFIER = 20

_CLIENT_PREFIX = "client:"


def find_shared_identifiers(
    clients: DataFrame, max_clients: int = MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Return each shared identifier `value` with its sorted `client_ids`.

    `max_clients + 1` rows are enough to detect a placeholder, so Spark drops any further rows before the shuffle.
    """
    identifiers_expr = (
        "array('passport:' || nullif(passport_num, ''), 'phone:' || nullif(phone, ''))"
    )
    client_identifiers = (
        clients.selectExpr("client_id", f"explode({identifiers_expr}) AS value")
        .filter("client_id IS NOT NULL AND value IS NOT NULL")
        .distinct()
        .selectExpr(
            "*", f"row_number() OVER ({window(['value'], ['client_id'])}) AS holder_no"
        )
        .filter(f"holder_no <= {max_clients + 1}")
    )
    clients_by_identifier = aggregate_by(
        client_identifiers,
        ["value"],
        "sort_array(collect_list(client_id)) AS client_ids",
    )
    return clients_by_identifier.filter(f"size(client_ids) BETWEEN 2 AND {max_clients}")


def find_identity_rings(
    clients: DataFrame, max_clients: int = MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Label each client with the minimum client ID and the size of its connected component."""
    edges = find_shared_identifiers(clients, max_clients).selectExpr(
        "client_ids[0] AS a", "explode(client_ids) AS b"
    )
    components = connected_components(edges.filter("a != b"))
    rings = aggregate_by(
        components, ["component"], "min(node) AS ring_id", "count(*) AS ring_size"
    )
    [hot_keys] = find_hot_keys(components, "component")
    members = salted_join(
        components, rings, "component", hot_keys, spread_by="node"
    ).withColumnRenamed("node", "client_id")
    all_clients = clients.filter("client_id IS NOT NULL").select("client_id").distinct()
    return all_clients.join(members, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(ring_id, client_id) AS ring_id",
        "coalesce(ring_size, 1) AS ring_size",
    )


def compute_blacklist_distance(
    clients: DataFrame,
    blacklist: DataFrame,
    max_clients: int = MAX_CLIENTS_PER_IDENTIFIER,
) -> DataFrame:
    """Return the nearest blacklisted client (lowest ID on ties) and its distance in `hops` for each reachable client.

    Shared identifiers are modeled as nodes to avoid generating client pairs, so one hop spans two edges.
    """
    client_identifiers = find_shared_identifiers(clients, max_clients).selectExpr(
        "explode(client_ids) AS client_id", "value"
    )
    edges = client_identifiers.selectExpr(
        f"'{_CLIENT_PREFIX}' || client_id AS a", "value AS b"
    )
    passports = aggregate_for_skew_join(
        blacklist.selectExpr("passport AS passport_num"), "passport_num"
    )
    blacklisted_clients = clients.filter("client_id IS NOT NULL").join(
        passports, "passport_num", "left_semi"
    )
    reachable_nodes = find_nearest_source(
        edges,
        blacklisted_clients.selectExpr(
            f"'{_CLIENT_PREFIX}' || client_id AS node"
        ).distinct(),
    )
    return reachable_nodes.filter(f"startswith(node, '{_CLIENT_PREFIX}')").selectExpr(
        f"substr(node, {len(_CLIENT_PREFIX) + 1}) AS client_id",
        "CAST(distance div 2 AS INT) AS hops",
        f"substr(source, {len(_CLIENT_PREFIX) + 1}) AS source_client",
    )
