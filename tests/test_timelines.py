"""Compare sliced window calculations with pure Python reference results for each slice configuration."""

import random
from datetime import timedelta

import pytest

from cardwatch.operators.timelines import (
    LookBack,
    SliceConfig,
    Timeline,
    with_look_back_metrics,
    with_next_match,
)
from cardwatch.operators.trailing import RollingSum, with_rolling_sums
from cardwatch.schemas import INT, TEXT, TIME, create_small_df, make_schema
from tests.support.frames import at, to_multiset, settings

EVENT_SCHEMA = make_schema(owner=TEXT, time=TIME, colour=TEXT, value=INT)
HOT_KEY_PREDICATE = "owner IS NULL OR owner = 'busy'"
SLICINGS = {
    "whole": None,
    "tiny slices": SliceConfig(HOT_KEY_PREDICATE, timedelta(seconds=1)),
    "small slices": SliceConfig(HOT_KEY_PREDICATE, timedelta(minutes=7)),
    "large slices": SliceConfig(HOT_KEY_PREDICATE, timedelta(hours=2)),
    "ranges": SliceConfig(HOT_KEY_PREDICATE, timedelta(hours=2), bursty=True),
}
STEPS = [
    LookBack(1, {"alike": "lag(value) OVER ({window})"}, lane=("colour",)),
    LookBack(3, {"total": "sum(coalesce(alike, -1)) OVER ({window} ROWS 3 PRECEDING)"}),
    LookBack(2, {"older": "lag(total, 2) OVER ({window})"}, lane=("colour",)),
]


@pytest.fixture(params=SLICINGS)
def timeline(request, spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield Timeline(("owner",), "time", ("colour", "value"), SLICINGS[request.param])


def generate_events_by_owner(copies: bool) -> list[list[tuple]]:
    rng = random.Random(7)
    events_by_owner = []
    for owner, count in (("busy", 600), (None, 90), ("quiet", 40), ("single", 1)):
        events = [
            (
                owner,
                at(1, 60 * rng.randrange(500) + rng.choice([0, 0, 0.000001])),
                rng.choice("aaaaaabbc"),
                rng.randrange(9),
            )
            for _ in range(count)
        ]
        events_by_owner.append(
            sorted(
                events + events[:1] * (count // 2) if copies else set(events),
                key=lambda event: event[1:],
            )
        )
    return events_by_owner


def create_events_df(spark, events_by_owner: list[list[tuple]]):
    events = [event for events in events_by_owner for event in events]
    return create_small_df(
        spark, EVENT_SCHEMA, random.Random(1).sample(events, len(events))
    )


@pytest.mark.parametrize("keep", [None, "older % 2 = 0"])
def test_look_back_metrics(spark, timeline, keep):
    events_by_owner = generate_events_by_owner(copies=True)
    expected = []
    for events in events_by_owner:
        history = []
        for event in events:
            same_colour_rows = [
                previous for previous in history if previous[2] == event[2]
            ]
            lag_value = same_colour_rows[-1][3] if same_colour_rows else None
            total = sum(
                -1 if value is None else value
                for value in [lag_value, *(previous[4] for previous in history[-3:])]
            )
            history.append(
                (
                    *event,
                    lag_value,
                    total,
                    same_colour_rows[-2][5] if len(same_colour_rows) > 1 else None,
                )
            )
        expected += [
            row
            for row in history
            if not keep or (row[6] is not None and row[6] % 2 == 0)
        ]
    assert to_multiset(
        with_look_back_metrics(
            create_events_df(spark, events_by_owner), timeline, STEPS, keep
        )
    ) == to_multiset(expected)


def test_next_match(spark, timeline):
    events_by_owner = generate_events_by_owner(copies=False)
    expected = [
        (
            *event,
            *next(
                (
                    candidate[1:]
                    for candidate in events[n:]
                    if candidate[2:] == ("b", 0)
                ),
                (None,) * 3,
            ),
        )
        for events in events_by_owner
        for n, event in enumerate(events)
    ]
    matched_df = with_next_match(
        create_events_df(spark, events_by_owner),
        timeline,
        "colour = 'b' AND value = 0",
        [],
        "next",
    )
    flattened_df = matched_df.selectExpr(
        *EVENT_SCHEMA.names, "next.time AS t", "next.colour AS c", "next.value AS v"
    )
    assert to_multiset(flattened_df) == to_multiset(expected)


def test_rolling_sums(spark, timeline):
    events_by_owner = generate_events_by_owner(copies=True)
    periods = [timedelta(hours=1), timedelta(hours=3)]
    expected = [
        (
            *event,
            *(
                sum(
                    other[3]
                    for other in events
                    if event[1] - period <= other[1] <= event[1]
                )
                for period in periods
            ),
        )
        for events in events_by_owner
        for event in events
    ]
    sums = {f"sum_{n}": RollingSum("value", period) for n, period in enumerate(periods)}
    assert to_multiset(
        with_rolling_sums(create_events_df(spark, events_by_owner), timeline, sums)
    ) == to_multiset(expected)
