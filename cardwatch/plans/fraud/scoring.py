"""Apply fraud rules to transactions.

Each `file_date` is a separate run: it is reported at its load time, uses the terminals and blacklist as of that time,
and its sequences do not cross file boundaries. Any number of runs can be scored in one pass.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cardwatch.functions.clock import OPEN_END_TIMESTAMP, ORIGIN_TIMESTAMP, load_time
from cardwatch.functions.expressions import string_array, text_literal, window
from cardwatch.operators.grouping import max_row_per_key, aggregate_by, union_all
from cardwatch.operators.history import valid_at
from cardwatch.operators.timelines import LookBack, Timeline, with_look_back_metrics
from cardwatch.plans.fraud.holders import PERSON_COLUMNS
from cardwatch.plans.fraud.rules import DAILY_RULES, DocumentRule, RuleSet, SequenceRule
from cardwatch.plans.transactions import HAS_DATE, EVENT_DATE, OUTGOING, SkewProfile
from cardwatch.schemas import ALERT
from cardwatch.storage.scratch import materialize

_VALID_AT_RUN = valid_at(load_time())


def with_terminal_at_run(
    transactions: DataFrame, terminals_history: DataFrame, skew_profile: SkewProfile
) -> DataFrame:
    """Add `terminal_type` and `city` from the terminal version that is valid at each row's load time."""
    versions = terminals_history.filter("deleted_flg = 0").selectExpr(
        "terminal_id AS terminal",
        "terminal_type",
        "terminal_city AS city",
        "start_dttm",
        "end_dttm",
    )
    joined = skew_profile.join_by_terminal(
        transactions, versions, condition=_VALID_AT_RUN
    )
    return joined.drop("start_dttm", "end_dttm")


def materialize_terminal_locations(
    terminals_history: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Materialize the terminal data used in scoring, so Spark can tell whether it is small enough to broadcast."""
    columns = (
        "terminal_id",
        "terminal_type",
        "terminal_city",
        "deleted_flg",
        "start_dttm",
        "end_dttm",
    )
    return materialize(
        terminals_history.filter("deleted_flg = 0").select(*columns), output_dir
    )


def with_blacklist_periods(
    holders: DataFrame, blacklist_history: DataFrame
) -> DataFrame:
    """Expand each holder into gapless validity periods, each with the passport's `blacklist_date` or null.

    Exactly one period is valid at any run, so transactions can join by card without a second join by passport.
    """
    passport_window = window(["passport"], ["start_dttm"])
    changes = blacklist_history.selectExpr(
        "passport AS passport_num",
        "start_dttm",
        f"lead(start_dttm, 1, {OPEN_END_TIMESTAMP}) OVER ({passport_window}) AS end_dttm",
        "IF(deleted_flg = 0, entry_date, NULL) AS blacklist_date",
        f"row_number() OVER ({passport_window}) = 1 AS is_first",
    )
    periods = changes.selectExpr(
        "passport_num",
        f"""stack(2, start_dttm, end_dttm, blacklist_date, IF(is_first, {ORIGIN_TIMESTAMP}, NULL), start_dttm, NULL)
            AS (start_dttm, end_dttm, blacklist_date)""",
    ).filter("start_dttm IS NOT NULL")
    # Without a rebalance, the join would reuse the partitioning by passport and Spark could not split a skewed key.
    return holders.join(periods.hint("rebalance"), "passport_num", "left").selectExpr(
        *holders.columns,
        "blacklist_date",
        f"coalesce(start_dttm, {ORIGIN_TIMESTAMP}) AS start_dttm",
        f"coalesce(end_dttm, {OPEN_END_TIMESTAMP}) AS end_dttm",
    )


def build_document_alerts(
    transactions: DataFrame,
    holders: DataFrame,
    rules: Sequence[DocumentRule],
    blacklist_history: DataFrame | None = None,
) -> DataFrame:
    """Return one alert per person, run and violated rule, with the timestamp of the first violation.

    The rules ignore the time of day, so transactions are aggregated to one row per card and day before any join.
    """
    card_days = aggregate_by(
        transactions.filter(f"{HAS_DATE} AND card_num IS NOT NULL"),
        ["card_num", "file_date", f"{EVENT_DATE} AS event_date"],
        "min(transaction_date) AS event_dt",
    )
    if blacklist_history is None:
        joined = card_days.join(holders, "card_num")
    else:
        joined = card_days.join(
            with_blacklist_periods(holders, blacklist_history), "card_num"
        ).filter(_VALID_AT_RUN)
    event_types_sql = ", ".join(
        f"IF({rule.condition}, {text_literal(rule.event_type)}, NULL)" for rule in rules
    )
    violations = (
        joined.filter(" OR ".join(f"({rule.condition})" for rule in rules))
        .selectExpr(
            "event_dt",
            *PERSON_COLUMNS,
            f"explode(array({event_types_sql})) AS event_type",
            f"{load_time()} AS report_dt",
        )
        .filter("event_type IS NOT NULL")
    )
    alerts = aggregate_by(
        violations,
        [name for name in ALERT.names if name != "event_dt"],
        "min(event_dt) AS event_dt",
    )
    return alerts.selectExpr(*ALERT.names)


def _merge_window_steps(steps: Iterable[LookBack]) -> list[LookBack]:
    """Merge steps with the same window partition columns (`lane`) so that they share one sort."""
    steps_by_partition: dict[tuple[str, ...], list[LookBack]] = {}
    for step in steps:
        steps_by_partition.setdefault(step.lane, []).append(step)
    return [
        LookBack(
            max(step.depth for step in group),
            {name: sql for step in group for name, sql in step.measures.items()},
            partition_columns,
            " OR ".join(
                f"({step.still_needed})" for step in group if step.still_needed
            ),
        )
        for partition_columns, group in steps_by_partition.items()
    ]


def _filter_eligible_rows(
    transactions: DataFrame, rules: Sequence[SequenceRule]
) -> DataFrame:
    is_eligible = (
        f"{HAS_DATE} AND {OUTGOING}"
        if all(rule.outgoing_only for rule in rules)
        else HAS_DATE
    )
    return transactions.filter(is_eligible).selectExpr(
        "*", f"coalesce({OUTGOING}, false) AS outgoing"
    )


def compute_sequence_features(
    transactions: DataFrame, timeline: Timeline, rule: SequenceRule
) -> DataFrame:
    """Compute a rule's window features for every eligible transaction."""
    return with_look_back_metrics(
        _filter_eligible_rows(transactions, [rule]), timeline, rule.steps
    )


def detect_sequence_hits(
    transactions: DataFrame,
    timeline: Timeline,
    rules: Sequence[SequenceRule],
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return one row per transaction and violated rule, with `rule_name`, `event_type` and the window features.

    All rules share one shuffle. The city change rule requires a `city` column. The `apart` columns further partition
    the windows without changing the shuffle key.
    """
    steps = _merge_window_steps(
        [
            *(rule.screen for rule in rules),
            *(step for rule in rules for step in rule.steps),
        ]
    )
    steps = [replace(step, lane=(*apart, *step.lane)) for step in steps]
    any_violation = " OR ".join(f"({rule.condition})" for rule in rules)
    hits = with_look_back_metrics(
        _filter_eligible_rows(transactions, rules), timeline, steps, keep=any_violation
    )
    rule_results_sql = ", ".join(
        f"struct({rule.condition} AS broken, {text_literal(rule.name)} AS rule_name,"
        f" {text_literal(rule.event_type)} AS event_type)"
        for rule in rules
    )
    return (
        hits.selectExpr("*", f"inline(array({rule_results_sql}))")
        .filter("broken")
        .drop("broken")
    )


def detect_daily_hits(
    transactions: DataFrame,
    terminals_history: DataFrame | None,
    skew_profile: SkewProfile,
    rules: Sequence[SequenceRule],
) -> DataFrame:
    """Return the sequence rule hits for each daily run. Only the city change rule needs `terminals_history`."""
    if terminals_history is not None:
        transactions = with_terminal_at_run(
            transactions, terminals_history, skew_profile
        )
    return detect_sequence_hits(transactions, skew_profile.timeline("file_date"), rules)


def build_sequence_alerts(
    hits: DataFrame,
    holders: DataFrame,
    skew_profile: SkewProfile,
    rules: Sequence[SequenceRule],
) -> DataFrame:
    """Join hits to holders using each rule's `several_holders` policy. Unknown cards get null holder columns."""

    def policy_condition(policy: str) -> str:
        rule_names = [rule.name for rule in rules if rule.several_holders == policy]
        return (
            f"array_contains({string_array(rule_names)}, rule_name)"
            if rule_names
            else "false"
        )

    holder_details = holders.selectExpr("card_num", *PERSON_COLUMNS)
    holders_by_mode = {
        True: holder_details.selectExpr("*", "1L AS holder_count"),
        False: max_row_per_key(
            holder_details,
            ["card_num"],
            holder_details.columns[1:],
            "count(*) AS holder_count",
        ),
    }
    modes = sorted({rule.several_holders == "each" for rule in rules})
    candidates = union_all(
        holders_by_mode[per_holder].selectExpr("*", f"{per_holder} AS one_each")
        for per_holder in modes
    )
    joined = skew_profile.join_by_card(
        hits, candidates, condition=f"one_each = {policy_condition('each')}"
    )
    return joined.filter(
        f"({policy_condition('nobody')} AND holder_count > 1) IS NOT TRUE"
    ).selectExpr(
        "transaction_date AS event_dt",
        "passport",
        "fio",
        "phone",
        "event_type",
        f"{load_time()} AS report_dt",
        "transaction_id",
        "card_num",
    )


def build_fraud_report(
    transactions: DataFrame,
    holders: DataFrame,
    terminals_history: DataFrame,
    blacklist_history: DataFrame,
    skew_profile: SkewProfile,
    rules: RuleSet = DAILY_RULES,
) -> DataFrame:
    """Return the alerts for all rules, without deduplicating across rules or runs."""
    alerts = []
    if rules.documents:
        alerts.append(
            build_document_alerts(
                transactions, holders, rules.documents, blacklist_history
            )
        )
    if rules.sequences:
        hits = detect_daily_hits(
            transactions, terminals_history, skew_profile, rules.sequences
        )
        alerts.append(
            build_sequence_alerts(
                hits, holders, skew_profile, rules.sequences
            ).selectExpr(*ALERT.names)
        )
    return union_all(alerts)


def enrich_transactions(
    transactions: DataFrame,
    holders: DataFrame,
    terminals_history: DataFrame,
    blacklist_history: DataFrame,
    skew_profile: SkewProfile,
) -> DataFrame:
    """Enrich each dated transaction with holder, terminal and blacklist attributes as of its run."""
    # Spark cannot estimate the size of a join result. Materialize it so it can be broadcast if small enough.
    holder_periods = materialize(with_blacklist_periods(holders, blacklist_history))
    with_terminals = with_terminal_at_run(
        transactions.filter(HAS_DATE), terminals_history, skew_profile
    )
    return skew_profile.join_by_card(
        with_terminals, holder_periods, condition=_VALID_AT_RUN
    ).selectExpr(
        *transactions.columns,
        "account",
        "account_valid_to",
        "client",
        "full_name",
        "passport_num",
        "passport_valid_to",
        "terminal_type",
        "city AS terminal_city",
        "blacklist_date",
    )
