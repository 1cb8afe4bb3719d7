"""Entry points that replay stored tables through the streaming jobs into a temporary warehouse.

By default the dates are replayed in two batches with a restart between them. The result does not depend on `steps`.
"""

from pyspark.sql import DataFrame, SparkSession
from cardwatch.plans.ingestion.inbox import ARRIVAL_DATE
from cardwatch.plans.transactions import PAYLOAD_COLUMNS
from cardwatch.sources.feed_names import BLACKLIST, TERMINALS, TRANSACTIONS
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse
from cardwatch.streaming.activity import CardSessions, TerminalDeclines
from cardwatch.streaming.alerts import AmountProbingAlerts, CityChangeAlerts
from cardwatch.streaming.blacklist import BlacklistChanges, BlacklistScreening
from cardwatch.streaming.landing import union_feeds, replay
from cardwatch.streaming.loading import DailyCycleStream, FileIngest, TransactionDedup

REPLAY_STEPS = 2


def stream_file_ingest(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Watch the inbox and append the valid lines of each transaction file once, as it arrives."""
    lines_df = replay(
        FileIngest(Warehouse.temporary(spark)),
        Inputs(spark, data_dir).inbox(),
        steps,
        day=ARRIVAL_DATE,
    )
    return lines_df.selectExpr("file_path", "line_no", "file_date", *PAYLOAD_COLUMNS)


def stream_transaction_dedup(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Emit only new or corrected transactions, dropping duplicates and unchanged redeliveries."""
    return replay(
        TransactionDedup(Warehouse.temporary(spark)),
        Inputs(spark, data_dir).transactions(),
        steps,
    )


def stream_blacklist_changes(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Convert the stream of full blacklist snapshots into a change feed of added, re-dated and removed passports."""
    return replay(
        BlacklistChanges(Warehouse.temporary(spark)),
        Inputs(spark, data_dir).blacklist(),
        steps,
    )


def stream_blacklist_screening(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Screen every streamed transaction against the blacklist as of its file date."""
    inputs = Inputs(spark, data_dir)
    feeds = {BLACKLIST: inputs.blacklist(), TRANSACTIONS: inputs.transactions()}
    return replay(
        BlacklistScreening(Warehouse.temporary(spark), inputs.masters()),
        union_feeds(spark, feeds),
        steps,
    )


def stream_city_change(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Raise two-city alerts on the transaction stream, across midnight too."""
    inputs = Inputs(spark, data_dir)
    return replay(
        CityChangeAlerts(Warehouse.temporary(spark), inputs.terminals),
        inputs.transactions(),
        steps,
    )


def stream_amount_probing(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Raise amount-probing alerts on the transaction stream, tracking each card's attempts across days."""
    return replay(
        AmountProbingAlerts(Warehouse.temporary(spark)),
        Inputs(spark, data_dir).transactions(),
        steps,
    )


def stream_terminal_declines(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Detect card testing: three or more cards declined at one terminal within ten minutes."""
    return replay(
        TerminalDeclines(Warehouse.temporary(spark)),
        Inputs(spark, data_dir).transactions(),
        steps,
    )


def stream_card_sessions(
    spark: SparkSession, data_dir: str, steps: int = REPLAY_STEPS
) -> DataFrame:
    """Sessionize the transaction stream by card."""
    return replay(
        CardSessions(Warehouse.temporary(spark)),
        Inputs(spark, data_dir).transactions(),
        steps,
    )
