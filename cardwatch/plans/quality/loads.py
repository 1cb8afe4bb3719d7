"""Data quality checks for the transaction feed."""

from pyspark.sql import DataFrame

from cardwatch.functions.clock import latest_on_or_before
from cardwatch.functions.expressions import sum_amount_if, window
from cardwatch.operators.grouping import aggregate_by, union_all
from cardwatch.plans.transactions import HAS_DATE, EVENT_DATE, HAS_ID_AND_DATE
from cardwatch.schemas import DATE, LONG, MONEY_TOTAL, make_schema
from cardwatch.sources.feeds import Feed
from cardwatch.storage.warehouse import Table

LOAD_AUDIT = Table(
    "load_audit",
    make_schema(
        file_date=DATE,
        rows_received=LONG,
        rows_rejected=LONG,
        rows_loaded=LONG,
        amount_loaded=MONEY_TOTAL,
        new_ids=LONG,
        resent_ids=LONG,
        versions_closed=LONG,
    ),
)


def audit_loads(transactions: DataFrame) -> DataFrame:
    """Reconcile row counts per file date, and count new IDs, redelivered IDs and closed versions."""
    deliveries = aggregate_by(
        transactions,
        [f"IF({HAS_DATE}, transaction_id, NULL) AS loaded_id", "file_date"],
        "count(*) AS received",
        f"count_if({HAS_DATE}) AS loaded",
        f"sum(IF({HAS_DATE}, amount, NULL)) AS amount",
    )
    previous_count_expr = f"lag(loaded) OVER ({window(['xxhash64(loaded_id)', 'loaded_id'], ['file_date'])})"
    return aggregate_by(
        deliveries.selectExpr(
            "*", f"IF(loaded_id IS NULL, NULL, {previous_count_expr}) AS closed"
        ),
        ["file_date"],
        "sum(received) AS rows_received",
        "sum(received - loaded) AS rows_rejected",
        "sum(loaded) AS rows_loaded",
        f"{sum_amount_if('amount')} AS amount_loaded",
        "count(loaded_id) - count(closed) AS new_ids",
        "count(closed) AS resent_ids",
        "coalesce(sum(closed), 0) AS versions_closed",
    )


def compute_arrival_delays(transactions: DataFrame) -> DataFrame:
    """Count transaction IDs by event date and days until first delivery, with the cumulative share received."""
    first_deliveries = aggregate_by(
        transactions.filter(HAS_ID_AND_DATE),
        ["xxhash64(transaction_id)", "transaction_id"],
        f"min(struct(file_date, {EVENT_DATE} AS event_date)) AS first",
    )
    delay_counts = aggregate_by(
        first_deliveries,
        [
            "first.event_date AS event_date",
            "datediff(first.file_date, first.event_date) AS delay_days",
        ],
        "count(*) AS id_count",
    )
    running_total_expr = (
        f"sum(id_count) OVER ({window(['event_date'], ['delay_days'])})"
    )
    return delay_counts.selectExpr(
        "*",
        f"{running_total_expr} / sum(id_count) OVER (PARTITION BY event_date) AS arrived_share",
    )


def find_unknown_cards_and_terminals(
    transactions: DataFrame, cards: DataFrame, terminals: Feed
) -> DataFrame:
    """Summarize transactions with no match in the card master or in the terminal snapshot as of their file date."""

    def aggregate_daily_usage(kind: str, key_column: str) -> DataFrame:
        group_keys = [f"'{kind}' AS kind", f"{key_column} AS key_value", "file_date"]
        return aggregate_by(
            transactions.filter(f"{key_column} IS NOT NULL"),
            group_keys,
            "count(*) AS rows",
            "sum(amount) AS amount",
        )

    unknown_cards = aggregate_daily_usage("card", "card_num").join(
        cards.selectExpr("card_num AS key_value").distinct(), "key_value", "left_anti"
    )
    known_terminals = terminals.rows.selectExpr(
        "terminal_id AS key_value", "file_date AS listed_on"
    ).distinct()
    unknown_terminals = (
        aggregate_daily_usage("terminal", "terminal")
        .selectExpr(
            "*", f"{latest_on_or_before(terminals.dates, 'file_date')} AS listed_on"
        )
        .join(known_terminals, ["key_value", "listed_on"], "left_anti")
    )
    return aggregate_by(
        union_all([unknown_cards, unknown_terminals]),
        ["kind", "key_value"],
        "sum(rows) AS row_count",
        f"{sum_amount_if('amount')} AS amount_sum",
        "min(file_date) AS first_file_date",
        "max(file_date) AS last_file_date",
    )
