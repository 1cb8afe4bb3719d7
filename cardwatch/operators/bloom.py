"""Blocked Bloom filters, one per `file_date`, stored as rows so that no filter has to fit in a single task.

A filter consists of 512-bit blocks. A key sets two bits in each 64-bit word of one block, so building is a bitwise OR
aggregation and probing is a join on the block number. Later filters get a smaller share of the false positive budget,
which bounds the overall rate for any number of filters (Almeida et al., "Scalable Bloom Filters", 2007).
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from cardwatch.functions.clock import date_literal
from cardwatch.operators.grouping import aggregate_by
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.schemas import DATE, LONG, make_schema

WORDS_PER_BLOCK = 8
FILTER_SCHEMA = make_schema(
    file_date=DATE,
    block_count=LONG,
    block=LONG,
    **{f"word_{n}": LONG for n in range(WORDS_PER_BLOCK)},
)

# Above this load, blocks are too saturated to be useful, so sizing starts here.
_MAX_KEYS_PER_BLOCK = 64


def false_positive_rate(keys_per_block: float) -> float:
    """Estimate the false positive rate, assuming the number of keys per block is Poisson distributed."""
    rate, probability = 0.0, math.exp(-keys_per_block)
    for key_count in range(1, 4 * _MAX_KEYS_PER_BLOCK):
        probability *= keys_per_block / key_count
        fill_ratio = 1 - (63 / 64) ** (2 * key_count)
        rate += (
            probability * (fill_ratio / 64 + fill_ratio**2 * 63 / 64) ** WORDS_PER_BLOCK
        )
    return rate


def block_count(key_count: int, filter_number: int, total_error_rate: float) -> int:
    """Return the block count for filter `filter_number` (1-based). Powers of two let similar filters share a probe."""
    error_budget = total_error_rate / (filter_number * (filter_number + 1))
    num_blocks = 1 << (key_count // _MAX_KEYS_PER_BLOCK).bit_length()
    while false_positive_rate(key_count / num_blocks) > error_budget:
        num_blocks *= 2
    return num_blocks


def _mask(word_index: int) -> str:
    """Return the SQL bitmask that a key with hash `_hash` sets in one word. Shift distances are taken modulo 64."""
    return f"(shiftleft(1L, hash(_hash, {2 * word_index})) | shiftleft(1L, hash(_hash, {2 * word_index + 1})))"


def build_filters(
    df: DataFrame, key: str, block_counts: Mapping[date, int]
) -> DataFrame:
    """Build one filter per date over the values of `key` and return the non-empty blocks."""
    sizes = ", ".join(
        f"{date_literal(day)}, {num_blocks}L"
        for day, num_blocks in block_counts.items()
    )
    return aggregate_by(
        df.selectExpr(
            "file_date",
            f"xxhash64({key}) AS _hash",
            f"map({sizes})[file_date] AS block_count",
        ),
        ["file_date", "block_count", "pmod(_hash, block_count) AS block"],
        *(f"bit_or({_mask(n)}) AS word_{n}" for n in range(WORDS_PER_BLOCK)),
    )


def get_first_dates_by_size(filters: DataFrame) -> dict[int, date]:
    """Map each distinct block count (one of a few powers of two) to the date of its earliest filter."""
    return dict(aggregate_by(filters, ["block_count"], "min(file_date)").collect())


def probe_earlier_filters(df: DataFrame, key: str, filters: DataFrame) -> DataFrame:
    """Return the distinct (`file_date`, `key`) pairs whose key may be present in an earlier date's filter.

    Each key is shuffled once per distinct size among the earlier filters, not once per filter.
    """
    sizes = (
        f"IF(file_date > {date_literal(day)}, {size}, NULL)"
        for size, day in get_first_dates_by_size(filters).items()
    )
    probes = (
        df.selectExpr(
            "file_date",
            key,
            f"explode(CAST(array({', '.join(sizes)}) AS ARRAY<BIGINT>)) AS _size",
        )
        .filter("_size IS NOT NULL")
        .selectExpr(
            "*", f"xxhash64({key}) AS _hash", f"pmod(xxhash64({key}), _size) AS block"
        )
    )
    [hot_blocks] = find_hot_keys(probes, "block")
    all_bits_set = " AND ".join(
        f"word_{n} & {_mask(n)} = {_mask(n)}" for n in range(WORDS_PER_BLOCK)
    )
    matches = salted_join(
        probes,
        filters.withColumnRenamed("file_date", "filter_date"),
        "block",
        hot_blocks,
        spread_by="file_date",
        condition=f"_size = block_count AND filter_date < file_date AND {all_bits_set}",
        how="left_semi",
    )
    return matches.selectExpr("file_date", key).distinct()
