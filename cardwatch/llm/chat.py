"""Split conversations into training windows that fit a token budget.

Prefix sums of token counts select the longest sequence of whole turns that fits. Each subsequent window starts with the
system turn and recent history. The loss mask covers only the first occurrence of each assistant turn.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, batched, chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnull
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.chat_template import (
    END_OF_TURN,
    header,
    parse_turns,
    render_turn,
    unescape,
)
from cardwatch.llm.columns import null_to_empty
from cardwatch.llm.workers import (
    arrow_type,
    cache_per_worker,
    slice_text_batches,
    to_batches,
)
from cardwatch.operators.grouping import union_all
from cardwatch.operators.ranking import with_global_rank
from cardwatch.session import pickle_module_by_value
from cardwatch.storage.scratch import materialize, materialize_and_count

SYSTEM, ASSISTANT = "system", "assistant"
WINDOW_SCHEMA = (
    "conv_id long, section long, window int, text string, loss_spans array<struct<start: long, end: long>>,"
    " repeated_turns int, n_tokens long, over_budget boolean, completes boolean"
)
DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long,"
    " max_window_tokens long"
)
# Row types within a section, in sort order. AS_NOTICE is a marker row rather than a turn: it only indicates
# that the conversation has multiple sections.
AS_NOTICE, AS_SYSTEM, AS_HISTORY, AS_NEW = range(4)
MAX_BUFFERED_WINDOWS = 256


@dataclass(frozen=True)
class WindowBudget:
    """Window limits: at most `tokens` overall, with up to `history_turns` repeated turns within `history_tokens`.

    A window also ends after every `section_turns` distinct turn numbers, regardless of gaps in the numbering. Sections
    are formatted independently, which distributes a very long conversation across tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256


class Turn(NamedTuple):
    """A rendered turn and its token count."""

    role: str
    rendered: str
    tokens: int


def format_windows(
    turns_df: DataFrame, model_path: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format `conv_id`, `turn`, `role` and `text` rows as `WINDOW_SCHEMA` rows, counting tokens with SentencePiece.

    `loss_spans` are code-point ranges of `text`, whose first `repeated_turns` turns are context. A turn that does not
    fit alongside the system turn is never truncated: it gets its own window, flagged `over_budget`. `completes` is set
    on the last window of a single-section conversation.

    Null roles and texts are treated as empty, and null ids as one conversation. Null turn numbers sort last, ties are
    broken by role and text, and duplicate rows count as separate turns. Other columns are ignored.
    """
    model = cache_per_worker(
        turns_df.sparkSession, _load_model, Path(model_path).read_bytes()
    )
    window_type = arrow_type(WINDOW_SCHEMA)

    def build_turn(row: dict) -> tuple[int, Turn]:
        rendered = render_turn(row["role"], row["text"])
        return row["part"], Turn(row["role"], rendered, len(model().encode(rendered)))

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(_rows(batches), itemgetter("conv_id", "section")):
            first_row = next(rows)
            is_only_section = first_row["part"] != AS_NOTICE
            windows = split_into_windows(
                map(build_turn, chain([first_row], rows) if is_only_section else rows),
                budget,
            )
            for window_idx, (window, next_window) in enumerate(
                pairwise(chain(windows, [None]))
            ):
                yield *key, window_idx, *_render_window(
                    *window, budget
                ), is_only_section and next_window is None

    sections_df = _split_into_sections(turns_df, budget).repartition(
        "conv_id", "section"
    )
    sorted_df = sections_df.sortWithinPartitions(
        "conv_id", "section", "part", asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.mapInArrow(
        lambda batches: to_batches(generate_windows(batches), window_type),
        WINDOW_SCHEMA,
    )


def _split_into_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to sections, copying in recent history and the first system turn if it precedes the section."""
    section_size = budget.section_turns
    df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    unsplit_df = df.selectExpr("*", "0L AS section", f"{AS_NEW} AS part")
    turn_counts_df = df.groupBy(col("conv_id").alias("owner")).count()
    long_convs_df, n_long_convs = materialize_and_count(
        turn_counts_df.filter(col("count") > section_size).select("owner")
    )
    if not n_long_convs:
        return unsplit_df

    same_conv = expr("conv_id <=> owner")
    df = df.join(long_convs_df, same_conv, "left_semi")
    ranks_df = _rank_turns(df, section_size)
    df = df.join(ranks_df, same_conv & expr("turn <=> number")).drop("owner", "number")
    is_section_tail = f"rank % {section_size} >= {section_size - budget.history_turns}"
    split_df = df.selectExpr(
        "*",
        f"explode(IF({is_section_tail}, array({AS_NEW}, {AS_HISTORY}), array({AS_NEW}))) AS part",
    )
    split_df = split_df.withColumn(
        "section", expr(f"section + int(part = {AS_HISTORY})")
    ).drop("rank")

    sections_df = materialize(
        ranks_df.filter(f"rank % {section_size} = 0").selectExpr(
            "owner AS conv_id", "section"
        )
    )
    unsplit_df = unsplit_df.join(
        sections_df.filter("section = 0").selectExpr("conv_id AS owner"),
        same_conv,
        "left_anti",
    )
    markers_df = sections_df.selectExpr(
        "*", "'' AS role", "'' AS text", f"{AS_NOTICE} AS part"
    )

    system_turns = df.filter(col("role") == SYSTEM).groupBy("conv_id")
    system_turns = system_turns.agg(
        expr("min(struct(section, rank, turn, role, text)) AS first")
    ).toDF("owner", "first")
    repeated_system_df = (
        sections_df.join(system_turns, same_conv)
        .filter("section > first.section")
        .selectExpr(
            "conv_id",
            "first.turn",
            "first.role",
            "first.text",
            "section",
            f"{AS_SYSTEM} AS part",
        )
    )
    return union_all([unsplit_df, split_df, repeated_system_df, markers_df])


def _rank_turns(turns_df: DataFrame, section_size: int) -> DataFrame:
    """Assign a zero-based `rank` and a `section` to each turn `number` of every multi-section conversation (`owner`).

    Only the turn numbers are sorted, and the sort is distributed regardless of conversation length.
    """
    turn_keys_df = materialize(turns_df.select("conv_id", "turn").distinct())
    positions_df = materialize(
        with_global_rank(
            turn_keys_df, [col("conv_id"), isnull("turn"), col("turn")], "position"
        )
    )
    conv_stats_df = positions_df.groupBy(col("conv_id").alias("owner")).agg(
        F.min("position"), count("*")
    )
    offsets_df = materialize(
        conv_stats_df.toDF("owner", "start", "numbers").filter(
            col("numbers") > section_size
        )
    )
    ranks_df = positions_df.join(offsets_df, expr("conv_id <=> owner")).withColumn(
        "rank", expr("position - start")
    )
    return materialize(
        ranks_df.selectExpr(
            "owner", "turn AS number", "rank", f"rank DIV {section_size} AS section"
        )
    )


def split_into_windows(
    section: Iterable[tuple[int, Turn]], budget: WindowBudget
) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Yield the context turns and new turns of each window in a section, holding one window in memory at a time."""
    system_turns = []
    history = []
    context = []
    new_turns = []
    prefix_sum = window_end = 0
    for row_type, turn in section:
        if row_type == AS_NEW:
            if new_turns and prefix_sum + turn.tokens > window_end:
                yield context, new_turns
                new_turns = []
            if not new_turns:
                context = system_turns + _truncate_history(
                    history,
                    budget.tokens - _sum_tokens(system_turns) - turn.tokens,
                    budget,
                )
                window_end = prefix_sum + budget.tokens - _sum_tokens(context)
            new_turns.append(turn)
            prefix_sum += turn.tokens
        if turn.role == SYSTEM and system_turns in ([], [turn]):
            system_turns = [turn]
        elif budget.history_turns:
            history = [*history, turn][-budget.history_turns :]
    if new_turns:
        yield context, new_turns


def _truncate_history(
    history: list[Turn], available_tokens: int, budget: WindowBudget
) -> list[Turn]:
    prefix_sums = list(accumulate((turn.tokens for turn in history), initial=0))
    return history[
        bisect_left(
            prefix_sums, prefix_sums[-1] - min(available_tokens, budget.history_tokens)
        ) :
    ]


def _render_window(
    context: list[Turn], new_turns: list[Turn], budget: WindowBudget
) -> tuple:
    all_turns = context + new_turns
    offsets = list(accumulate((len(turn.rendered) for turn in all_turns), initial=0))
    loss_spans = [
        (start + len(header(turn.role)), start + len(turn.rendered) - len(END_OF_TURN))
        for turn, start in zip(new_turns, offsets[len(context) :])
        if turn.role == ASSISTANT
    ]
    n_tokens = _sum_tokens(all_turns)
    return (
        "".join(turn.rendered for turn in all_turns),
        loss_spans,
        len(context),
        n_tokens,
        n_tokens > budget.tokens,
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse formatted windows, in any order, and return the `DIGEST_SCHEMA` audit columns for each `conv_id`.

    `turns_sha256` hashes the role and text of every new turn, each followed by a newline; `loss_sha256` hashes the
    unescaped text in the loss spans. Conversations with contiguous windows are hashed map-side, and only the remaining
    windows are shuffled. A hash cannot be parallelized, so one task streams each such conversation window by window.
    """
    partial_schema = f"{WINDOW_SCHEMA}, digest struct<{DIGEST_SCHEMA}>"
    output_schema = f"conv_id long, {DIGEST_SCHEMA}"
    partial_type = arrow_type(partial_schema)
    output_type = arrow_type(output_schema)
    windows_df = windows_df.select(arrow_type(WINDOW_SCHEMA).names)
    partial_df = windows_df.mapInArrow(
        lambda batches: to_batches(
            _digest_buffered_conversations(batches), partial_type
        ),
        partial_schema,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "window"
    )
    return sorted_df.mapInArrow(
        lambda batches: to_batches(
            _digest_remaining_conversations(batches), output_type
        ),
        output_schema,
    )


def _digest_buffered_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, windows in groupby(_rows(batches), itemgetter("conv_id")):
        for buffer in batched(windows, MAX_BUFFERED_WINDOWS):
            if buffer[-1]["completes"] and all(
                row["window"] == window_idx for window_idx, row in enumerate(buffer)
            ):
                yield {
                    "conv_id": conv_id,
                    "text": "",
                    "digest": _compute_digest(buffer),
                }
            else:
                yield from buffer


def _digest_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
        first_row = next(rows)
        yield conv_id, *(
            first_row["digest"].values()
            if first_row["digest"]
            else _compute_digest(chain([first_row], rows))
        )


def _compute_digest(windows: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = max_window_tokens = 0
    for window in windows:
        for role, text in list(parse_turns(window["text"]))[window["repeated_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
        max_window_tokens = max(max_window_tokens, window["n_tokens"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
        max_window_tokens,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in slice_text_batches(batches) for row in batch.to_pylist())


def _sum_tokens(turns: list[Turn]) -> int:
    return sum(turn.tokens for turn in turns)


def _load_model(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


pickle_module_by_value(__name__)
