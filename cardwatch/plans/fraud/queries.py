"""Entry points for the fraud rules. Each staged day is scored as a separate run."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.clock import SECOND, interval
from cardwatch.plans.fraud import rules, scoring, staged
from cardwatch.plans.fraud.city_variants import (
    detect_city_changes_across_files,
    detect_city_changes_as_of_event,
)
from cardwatch.plans.fraud.export import EXPORT, export_report
from cardwatch.plans.fraud.holders import join_masters, publish_holders_view
from cardwatch.plans.transactions import SkewProfile
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs
from cardwatch.storage.warehouse import Warehouse


def _build_document_alerts(
    inputs: Inputs, rule: rules.DocumentRule, blacklist: DataFrame | None = None
) -> DataFrame:
    return scoring.build_document_alerts(
        inputs.transactions(), join_masters(inputs.masters()), [rule], blacklist
    )


def _build_amount_alerts(inputs: Inputs, rule: rules.AmountProbingRule) -> DataFrame:
    transactions = inputs.transactions()
    skew_profile = SkewProfile.of_cards(transactions)
    hits = scoring.detect_daily_hits(transactions, None, skew_profile, [rule])
    return scoring.build_sequence_alerts(
        hits, join_masters(inputs.masters()), skew_profile, [rule]
    )


def card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view `v_clients_accounts_cards`, which maps cards to their holders and keeps unmatched rows."""
    return publish_holders_view(Inputs(spark, data_dir).masters())


def fraud_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag people who use a card after their passport's expiry date."""
    return _build_document_alerts(Inputs(spark, data_dir), rules.EXPIRED_PASSPORT)


def fraud_expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag people who use a card after its account contract has expired."""
    return _build_document_alerts(Inputs(spark, data_dir), rules.EXPIRED_ACCOUNT)


def fraud_blacklisted_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag people blacklisted as of the run who used a card on or before their blacklist date."""
    inputs = Inputs(spark, data_dir)
    return _build_document_alerts(
        inputs, rules.BLACKLISTED_UNTIL, staged.blacklist_history(inputs)
    )


def fraud_blacklisted_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag people blacklisted as of the run who used a card on or after their blacklist date."""
    inputs = Inputs(spark, data_dir)
    return _build_document_alerts(
        inputs, rules.BLACKLISTED_SINCE, staged.blacklist_history(inputs)
    )


def fraud_city_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made in a different city within an hour of the card's previous transaction."""
    inputs = Inputs(spark, data_dir)
    transactions, terminals, skew_profile = staged.sequence_inputs(inputs)
    hits = scoring.detect_daily_hits(
        transactions, terminals, skew_profile, [rules.CITY_CHANGE]
    )
    return scoring.build_sequence_alerts(
        hits, join_masters(inputs.masters()), skew_profile, [rules.CITY_CHANGE]
    )


def fraud_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a successful transaction that is the last of four attempts with rising amounts within 20 minutes."""
    return _build_amount_alerts(Inputs(spark, data_dir), rules.AMOUNT_PROBING)


def fraud_amount_falling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a successful transaction that is the last of four attempts with falling amounts within 20 minutes."""
    return _build_amount_alerts(Inputs(spark, data_dir), rules.AMOUNT_FALLING)


def amount_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount rule's window features for every outgoing transaction, for tuning or explaining alerts."""
    transactions = Inputs(spark, data_dir).transactions()
    rule = rules.AMOUNT_PROBING
    features = scoring.compute_sequence_features(
        transactions, SkewProfile.of_cards(transactions).timeline("file_date"), rule
    )
    return features.selectExpr(
        "file_date",
        "card_num",
        "transaction_id",
        "transaction_date",
        "amount",
        "previous_amount",
        f"{rule.moved} AS rising",
        f"{rule.move_count} AS rising_count",
        "success_count",
        f"(transaction_date - first_dt) div {interval(SECOND)} AS span_seconds",
    )


def fraud_city_cross_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect city changes across daily files by scoring each file with all earlier files as context."""
    return detect_city_changes_across_files(
        *staged.sequence_inputs(Inputs(spark, data_dir))
    )


def fraud_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the city change rule using terminal locations as of each transaction's date."""
    inputs = Inputs(spark, data_dir)
    return detect_city_changes_as_of_event(
        inputs.transactions(), Feed.of(inputs.terminals())
    )


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every dated transaction with holder, terminal and blacklist attributes as of its daily run."""
    return scoring.enrich_transactions(
        *staged.build_report_inputs(Inputs(spark, data_dir))
    )


def fraud_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report for all past days in one pass and export it newest first, with each alert's rank."""
    warehouse = Warehouse.temporary(spark)
    export_report(
        warehouse,
        scoring.build_fraud_report(
            *staged.build_report_inputs(Inputs(spark, data_dir))
        ),
    )
    return warehouse.read(EXPORT)
