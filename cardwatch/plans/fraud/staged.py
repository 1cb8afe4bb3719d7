"""Build scoring inputs directly from the staging tables, without a warehouse."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwatch.plans.fraud.holders import join_masters
from cardwatch.plans.history.dimensions import BLACKLIST, TERMINALS, build_history
from cardwatch.plans.transactions import SkewProfile
from cardwatch.session import run_in_parallel
from cardwatch.sources.feeds import Feed
from cardwatch.sources.tables import Inputs


class SequenceInputs(NamedTuple):
    """Inputs to the sequence rules, in the argument order of the scoring functions."""

    transactions: DataFrame
    terminals_history: DataFrame
    traffic: SkewProfile


class ReportInputs(NamedTuple):
    """Inputs to the full report, in the argument order of `build_fraud_report`."""

    transactions: DataFrame
    holders: DataFrame
    terminals_history: DataFrame
    blacklist_history: DataFrame
    traffic: SkewProfile


def terminals_history(inputs: Inputs) -> DataFrame:
    return build_history(Feed.of(inputs.terminals()), TERMINALS)


def blacklist_history(inputs: Inputs) -> DataFrame:
    return build_history(Feed.of(inputs.blacklist()), BLACKLIST)


def sequence_inputs(inputs: Inputs) -> SequenceInputs:
    """Build the terminal history and the transaction skew profile in parallel."""
    transactions = inputs.transactions()
    terminals, skew_profile = run_in_parallel(
        inputs.spark,
        partial(terminals_history, inputs),
        partial(SkewProfile.of, transactions),
    )
    return SequenceInputs(transactions, terminals, skew_profile)


def build_report_inputs(inputs: Inputs) -> ReportInputs:
    """Add the holders and the blacklist history to `sequence_inputs`."""
    (transactions, terminals, skew_profile), blacklist, holders = run_in_parallel(
        inputs.spark,
        partial(sequence_inputs, inputs),
        partial(blacklist_history, inputs),
        lambda: join_masters(inputs.masters()),
    )
    return ReportInputs(transactions, holders, terminals, blacklist, skew_profile)
