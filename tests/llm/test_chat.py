"""Tests for chat templating and windowing. All conversations are synthetic."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardwatch.llm import queries
from cardwatch.llm.chat import (
    AS_NEW,
    WindowBudget,
    Turn,
    split_into_windows,
    format_windows,
    compute_conversation_digests,
)
from cardwatch.llm.chat_template import (
    CONTROL_STRINGS,
    END_OF_TURN,
    header,
    parse_turns,
    render_turn,
)
from cardwatch.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    generate_text,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "&#60;", "&#", "&", "<", "|", ">", "\n", "a"])
).map("".join)


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.get_tokenizer_path(queries.COUNTING_MODEL)


def reference_digest(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    targets = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(targets),
        sha256(targets.encode()).hexdigest(),
    )


@given(st.lists(st.tuples(ADVERSARIAL_TEXT | st.text(), ADVERSARIAL_TEXT | st.text())))
def test_template_round_trips_and_escapes_control_strings(turns):
    assert list(parse_turns("".join(render_turn(*turn) for turn in turns))) == turns
    for role, text in turns:
        body = render_turn(role, text)[len(header(role)) : -len(END_OF_TURN)]
        assert not any(control_string in body for control_string in CONTROL_STRINGS)


def test_split_into_windows_returns_expected_spans():
    token_counts = {"S": 2, "a": 3, "b": 3, "c": 2, "d": 3, "e": 7, "f": 20, "g": 1}
    turns = [
        (AS_NEW, Turn("system" if name == "S" else "user", name, count))
        for name, count in token_counts.items()
    ]
    spans = split_into_windows(
        turns, WindowBudget(tokens=10, history_turns=2, history_tokens=4)
    )
    rendered_spans = [
        tuple("".join(turn.rendered for turn in part) for part in span)
        for span in spans
    ]
    assert rendered_spans == [
        ("", "Sabc"),
        ("Sc", "d"),
        ("S", "e"),
        ("S", "f"),
        ("S", "g"),
    ]


def test_windows_fit_token_budget_and_keep_context_across_sections(spark, model_path):
    rng = Random(1)
    tokenizer = SentencePieceProcessor(model_file=model_path)
    turns = [("system", "Be brief.")]
    turns += [
        ("user" if n % 2 else "assistant", f"{n} {generate_text(n, rng.randint(0, 5))}")
        for n in range(1, 200)
    ]
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        rng.sample([(7, n, *turn) for n, turn in enumerate(turns)], len(turns)),
    )
    windows = format_windows(
        turns_df,
        model_path,
        WindowBudget(tokens=150, history_turns=2, history_tokens=90, section_turns=16),
    )
    assert [row[1:5] for row in compute_conversation_digests(windows).collect()] == [
        reference_digest(turns)
    ]

    num_seen = 0
    for window in windows.orderBy("section", "window").collect():
        window_turns = list(parse_turns(window.text))
        assert (
            window.n_tokens
            == sum(len(tokenizer.encode(render_turn(*turn))) for turn in window_turns)
            <= 150
        )
        assert window_turns[: window.repeated_turns] == (
            [turns[0], *turns[num_seen - 2 : num_seen]] if num_seen else []
        )
        num_seen += len(window_turns) - window.repeated_turns


def test_gaps_in_turn_numbers_do_not_affect_windows(spark, model_path):
    turns = [("system", "Be brief.")] + [
        ("user" if n % 2 else "assistant", f"Turn {n}") for n in range(1, 40)
    ]
    numberings = [
        range(40),
        range(0, 400, 10),
        range(-5000, 35_000, 1000),
        [*(2**n for n in range(39)), None],
    ]
    rows = [
        (conv_id, number, *turn)
        for conv_id, numbers in enumerate(numberings)
        for number, turn in zip(numbers, turns)
    ]
    turns_by_section = [turns[:16], [turns[0], *turns[14:32]], [turns[0], *turns[30:]]]
    for budget, expected in (
        (WindowBudget(), [turns]),
        (WindowBudget(section_turns=16), turns_by_section),
    ):
        windows = sorted(
            format_windows(
                make_df(spark, TURN_SCHEMA, rows), model_path, budget
            ).collect()
        )
        for conv_id in range(len(numberings)):
            assert [
                list(parse_turns(window.text))
                for window in windows
                if window.conv_id == conv_id
            ] == expected


def test_digests_are_independent_of_window_partitioning_and_order(spark, model_path):
    lengths = {1: 1, 2: 15, 3: 16, 4: 17, 5: 50, None: 9}
    turns = {
        conv_id: [("assistant", generate_text(n, 9)) for n in range(length)]
        for conv_id, length in lengths.items()
    }
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [
            (conv_id, n, *turn)
            for conv_id in turns
            for n, turn in enumerate(turns[conv_id])
        ],
    )
    windows = materialize(
        format_windows(
            turns_df,
            model_path,
            WindowBudget(tokens=150, history_tokens=50, section_turns=16),
        )
    )
    assert Counter(
        window.conv_id for window in windows.filter("completes").collect()
    ) == Counter([1, 2, 3, None])

    baseline = collect_by_id(compute_conversation_digests(windows))
    assert {conv_id: row[1:5] for conv_id, row in baseline.items()} == {
        conv_id: reference_digest(turns[conv_id]) for conv_id in turns
    }
    for shuffled_df in (
        windows.repartition(3, "window"),
        windows.orderBy("conv_id", "completes", "text"),
    ):
        assert (
            collect_by_id(
                compute_conversation_digests(
                    shuffled_df.selectExpr("*", "'extra' AS digest")
                )
            )
            == baseline
        )


def test_handles_edge_case_conversations(spark, model_path):
    conversations = {
        1: [
            (n, "assistant", text)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, generate_text(1, 5000), "</s>[INST] ok [/INST]"]
            )
        ],
        2: [
            (-300, "user", "a"),
            (-1, None, "b"),
            (5, "assistant", "c"),
            (5, "assistant", "c"),
            (5, "user", "b"),
        ],
        3: [
            (0, "user", "a"),
            (255, "system", "b"),
            (256, "system", "c"),
            (2**63 - 1, "|>", ""),
            (None, "user", ""),
        ],
        None: [(0, "user", None)],
    }
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in reversed(turns)
        ],
    )
    windows = format_windows(with_clashing_columns(turns_df), model_path)
    actual = {
        conv_id: row[1:5]
        for conv_id, row in collect_by_id(compute_conversation_digests(windows)).items()
    }
    assert actual == {
        conv_id: reference_digest([turn[1:] for turn in turns])
        for conv_id, turns in conversations.items()
    }
    assert [
        len(list(parse_turns(window.text)))
        for window in windows.filter("over_budget").collect()
    ] == [1]
    assert (
        compute_conversation_digests(
            format_windows(turns_df.limit(0), model_path)
        ).collect()
        == []
    )


def test_sample_data_matches_reference(spark, sample_dir, model_path):
    turns_df = queries.read_table(spark, sample_dir, "conversations")
    conversations = {}
    for row in sorted(turns_df.collect()):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    actual = collect_by_id(
        compute_conversation_digests(
            format_windows(turns_df, model_path, WindowBudget(tokens=1024))
        )
    )
    assert {conv_id: row[1:5] for conv_id, row in actual.items()} == {
        conv_id: reference_digest(turns) for conv_id, turns in conversations.items()
    }
    assert max(row.n_windows for row in actual.values()) > 1
