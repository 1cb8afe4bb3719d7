"""Propagate risk from cards with confirmed fraud to connected terminals and cards."""

from functools import partial

from pyspark.sql import DataFrame

from cardwatch.operators.graphs import bipartite_pagerank
from cardwatch.plans.transactions import confirmed_fraud
from cardwatch.session import run_in_parallel
from cardwatch.storage.scratch import materialize

DAMPING = 0.85
NUM_ITERATIONS = 10


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    damping: float = DAMPING,
    num_iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Run personalized PageRank on the card-terminal graph, splitting a total risk of 1 among confirmed fraud cards."""
    card_terminal_pairs = (
        transactions.select("card_num", "terminal").dropna().distinct()
    )
    edges, fraud_transactions = run_in_parallel(
        transactions.sparkSession,
        partial(materialize, card_terminal_pairs.toDF("a", "b")),
        partial(confirmed_fraud, transactions, reviews),
    )
    seed_nodes = fraud_transactions.selectExpr("card_num AS node").distinct()
    return bipartite_pagerank(edges, seed_nodes, damping, num_iterations).selectExpr(
        "IF(side = 'a', 'card', 'terminal') AS kind",
        "node AS node_id",
        "degree",
        "score AS risk",
    )
