"""License detection using prioritized signature rules.

A single Aho-Corasick keyword pass prefilters hundreds of rules to the few that can match a text. Overlapping matches,
such as "CC BY" inside "CC BY-NC 4.0", are resolved by priority and containment.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    lit,
    size,
    sort_array,
)

from cardwatch.llm.columns import null_to_empty
from cardwatch.llm.license_signatures import PATTERN_MACROS, TIERS
from cardwatch.llm.workers import make_scalar_udf, cache_per_worker
from cardwatch.session import pickle_module_by_value

DETECTION_SCHEMA = "struct<start: long, end: long, word: long, label: string, tier: string, score: double, suppressed: boolean>"
KEYWORDS_PER_RULE = 2

_UNCLAIMED = 255
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZE_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _SEPARATORS,
    ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD_MASK_TABLE = bytes(code if code == ord(" ") else ord("x") for code in range(256))


class Signature(NamedTuple):
    """A compiled rule, evaluated only on texts containing all its `keywords`. A lower `rank` means higher priority."""

    label: str | None
    tier: str
    rank: int
    score: float
    pattern: re.Pattern
    keywords: tuple[str, ...]


class Match(NamedTuple):
    """The span matched by a signature, as code point offsets."""

    start: int
    end: int
    signature: Signature


def compile_signatures(
    tiers: Sequence[tuple[str, float, str]] = TIERS,
) -> list[Signature]:
    """Compile rule tiers in the `license_signatures` format into signatures."""
    signatures = []
    for rank, (tier, score, rules) in enumerate(tiers):
        for line in rules.strip().splitlines():
            label, rule_pattern = line.split(maxsplit=1)
            for macro, expansion in PATTERN_MACROS.items():
                rule_pattern = rule_pattern.replace(macro, expansion)
            regex = (
                rule_pattern.replace(" ~", "~")
                .replace(" ", " ++")
                .replace("~", "( ++[^ ]++){0,12}?")
            )
            pattern = re.compile(
                f" {regex}(?= )".replace("(", "(?:").replace("(?:?", "(?")
            )
            license_label = None if label == "-" else label
            signatures.append(
                Signature(
                    license_label, tier, rank, score, pattern, _keywords(rule_pattern)
                )
            )
    return signatures


def _keywords(rule_pattern: str) -> tuple[str, ...]:
    """Return the longest literal words outside any regex group, which every match must contain."""
    masked = rule_pattern
    while group := re.search(r"\(([^()]*)\)\??", masked):
        space_before, space_after = (
            " " if char == " " else "" for char in (group[1][0], group[1][-1])
        )
        masked = f"{masked[: group.start()]}{space_before}#{space_after}{masked[group.end() :]}"
    words = sorted(
        {word for word in masked.split() if word.isalnum()},
        key=lambda word: (-len(word), word),
    )
    if not words or "|" in masked:
        raise ValueError(
            f"the rule {rule_pattern!r} needs a word that stands in every match"
        )
    return tuple(words[:KEYWORDS_PER_RULE])


class LicenseScanner:
    """Matches license signatures against individual texts."""

    def __init__(self, signatures: Iterable[tuple]):
        self._by_keyword: dict[str, list[Signature]] = defaultdict(list)
        self._keywords = Automaton()
        for signature in map(Signature._make, signatures):
            self._by_keyword[signature.keywords[0]].append(signature)
            self._keywords.add_word(f" {signature.keywords[0]} ", signature.keywords[0])
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its detections, ordered by start offset."""
        normalized_bytes = b" " + text.translate(_NORMALIZE_TABLE) + b" "
        normalized_text = normalized_bytes.decode()
        detections, word_index, prev_start = [], 0, 0
        for (start, end, signature), suppressed in _resolve_overlaps(
            list(self._matches(normalized_text))
        ):
            word_index += _count_words(normalized_text[prev_start : start + 1].encode())
            prev_start = start
            detections.append(
                (
                    start,
                    end,
                    word_index,
                    signature.label,
                    signature.tier,
                    signature.score,
                    suppressed,
                )
            )
        return _count_words(normalized_bytes), detections

    def _matches(self, normalized_text: str) -> Iterator[Match]:
        for keyword in sorted(
            {keyword for _, keyword in self._keywords.iter(normalized_text)}
        ):
            for signature in self._by_keyword[keyword]:
                if all(
                    f" {other} " in normalized_text for other in signature.keywords[1:]
                ):
                    for match in signature.pattern.finditer(normalized_text):
                        yield Match(match.start(), match.end() - 1, signature)


def _resolve_overlaps(matches: list[Match]) -> list[tuple[Match, bool]]:
    """Flag a match as suppressed if accepted matches fully cover it or one from a higher tier overlaps it.

    Matches are processed in priority order, longest first within each tier.
    """
    rank_by_offset = bytearray([_UNCLAIMED]) * max(
        (match.end for match in matches), default=0
    )
    resolved = []
    for match in sorted(
        matches,
        key=lambda match: (match.signature.rank, match.start - match.end, match.start),
    ):
        span_ranks = rank_by_offset[match.start : match.end]
        suppressed = (
            _UNCLAIMED not in span_ranks or min(span_ranks) < match.signature.rank
        )
        if not suppressed:
            rank_by_offset[match.start : match.end] = [match.signature.rank] * len(
                span_ranks
            )
        resolved.append((match, suppressed))
    return sorted(resolved, key=lambda pair: pair[0].start)


def _count_words(normalized_bytes: bytes) -> int:
    return normalized_bytes.translate(_WORD_MASK_TABLE).count(b" x")


def scan_licenses(
    docs: DataFrame, tiers: Sequence[tuple[str, float, str]] = TIERS
) -> DataFrame:
    """Return `doc_id`, `n_words` and `detections` for every row, including duplicates, in one pass without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each detection includes its span in code points,
    the index of its first `word`, and whether another match `suppressed` it. Denials have a null label. A null or empty
    `text` has no words and no detections. Other columns are ignored.
    """
    get_scanner = cache_per_worker(
        docs.sparkSession, LicenseScanner, list(map(tuple, compile_signatures(tiers)))
    )
    scan_udf = make_scalar_udf(
        lambda text: get_scanner().scan(text),
        f"struct<n_words: long, detections: array<{DETECTION_SCHEMA}>>",
    )
    return docs.select(
        "doc_id", scan_udf(null_to_empty("text").cast("binary")).alias("found")
    ).select("doc_id", "found.*")


def summarize_licenses(scan_results: DataFrame) -> DataFrame:
    """Summarize each row's detections as base phrase counts and positions, labels, and the top unsuppressed score.

    Base phrases contribute to the labels even when suppressed.
    """
    base = F.filter("detections", lambda detection: detection["tier"] == "base")
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    label_inputs = {"base_labels": base, "labels": concat(base, unsuppressed)}
    return scan_results.select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["word"]).alias("first_word"),
        array_max(base["word"]).alias("last_word"),
        *(
            array_join(sort_array(array_distinct(col["label"])), ",").alias(name)
            for name, col in label_inputs.items()
        ),
        coalesce(array_max(unsuppressed["score"]), lit(0.0)).alias("score"),
    )


pickle_module_by_value(__name__)
