"""Entry points for alert investigation and rule tuning."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.history import get_latest_state
from cardwatch.operators.skew import find_hot_keys
from cardwatch.plans.casework import investigation, tuning
from cardwatch.plans.fraud.rules import (
    AMOUNT_FALLING,
    AMOUNT_PROBING,
    CITY_CHANGE,
    DAILY_RULES,
)
from cardwatch.plans.fraud.scoring import detect_daily_hits, build_fraud_report
from cardwatch.plans.fraud.staged import build_report_inputs, sequence_inputs
from cardwatch.plans.history.dimensions import TERMINALS
from cardwatch.plans.transactions import SkewProfile, get_current_rows
from cardwatch.sources.tables import Inputs

CITY_LIMITS_MINUTES = (5, 15, 30, 60, 120, 240)
EVIDENCE_WINDOW = timedelta(minutes=30)
TERMINALS_PER_CITY = 5
MIN_CARDS_PER_TERMINAL = 5


def city_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the city-change rule's alerts and flagged cards at time limits from 5 minutes to 4 hours."""
    return tuning.sweep_city_limit(
        *sequence_inputs(Inputs(spark, data_dir)), CITY_LIMITS_MINUTES
    )


def city_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-change hits per city pair, to find false positives caused by neighbouring cities or misspellings."""
    inputs = Inputs(spark, data_dir)
    transactions, terminals, skew = sequence_inputs(inputs)
    hits = detect_daily_hits(transactions, terminals, skew, [CITY_CHANGE])
    return tuning.count_hits_by_city_pair(
        hits, inputs.reviews(), *find_hot_keys(transactions, "transaction_id")
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of the sequence rules against analysts' fraud labels."""
    inputs = Inputs(spark, data_dir)
    rules = [*DAILY_RULES.sequences, AMOUNT_FALLING]
    return tuning.compute_precision_recall(
        *sequence_inputs(inputs), rules, inputs.reviews()
    )


def alert_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alerts as confirmed, withdrawn or added after applying corrections and rescoring by event date."""
    return tuning.restate_hits(
        *sequence_inputs(Inputs(spark, data_dir)), DAILY_RULES.sequences
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and affected passports per report day and rule, with all subtotals."""
    return investigation.summarize_alerts(
        build_fraud_report(*build_report_inputs(Inputs(spark, data_dir)))
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the passports in the fraud report into a work queue."""
    return investigation.rank_offenders(
        build_fraud_report(*build_report_inputs(Inputs(spark, data_dir)))
    )


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transactions within 30 minutes before or after each of its amount-probing alerts."""
    transactions = Inputs(spark, data_dir).transactions()
    skew = SkewProfile.of_cards(transactions)
    hits = detect_daily_hits(transactions, None, skew, [AMOUNT_PROBING])
    return investigation.find_surrounding_transactions(
        hits, get_current_rows(transactions), skew, EVIDENCE_WINDOW
    )


def post_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each flagged card's spending between its first hit and the daily report, and after the report."""
    transactions, terminals, skew = sequence_inputs(Inputs(spark, data_dir))
    hits = detect_daily_hits(transactions, terminals, skew, DAILY_RULES.sequences)
    return investigation.aggregate_spending_after_first_hit(
        hits, get_current_rows(transactions), skew
    )


def terminal_alert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five active terminals in each city by number of cards that triggered alerts."""
    transactions, terminals, skew = sequence_inputs(Inputs(spark, data_dir))
    hits = detect_daily_hits(transactions, terminals, skew, DAILY_RULES.sequences)
    return investigation.find_top_terminals(
        hits, get_latest_state(terminals, TERMINALS), TERMINALS_PER_CITY
    )


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals whose customers were later defrauded unusually often."""
    inputs = Inputs(spark, data_dir)
    transactions = inputs.transactions()
    skew = SkewProfile.of_cards(transactions)
    return investigation.find_suspect_terminals(
        get_current_rows(transactions), inputs.reviews(), skew, MIN_CARDS_PER_TERMINAL
    )
