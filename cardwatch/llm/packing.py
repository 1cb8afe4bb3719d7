"""Pack documents into training sequences using best-fit decreasing.

`tokenize_and_split` tokenizes the texts and splits only those longer than a sequence. `pack_pieces` distributes the
pieces across shards, sorts each shard by descending length in Spark, and assigns each piece to the best-fitting open
sequence. `assemble_sequences` concatenates the pieces of each sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import os
from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, collect_list, desc, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cardwatch.llm.columns import null_to_empty
from cardwatch.llm.workers import (
    arrow_type,
    cache_per_worker,
    slice_text_batches,
    to_batches,
)
from cardwatch.session import pickle_module_by_value, get_parallelism

ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
WORD_CACHE_BYTES = 24 << 20
# Smaller shards have too few documents to pack tightly; larger shards cause the sort to spill.
MIN_SHARD_DOCUMENTS = 4_000
MAX_SHARD_DOCUMENTS = 50_000


class Encoder:
    """Encodes texts as little-endian uint32 token IDs."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [_as_bytes(self._ids_of(text)) for text in texts.to_pylist()]

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class CachedWordEncoder(Encoder):
    """Caches token IDs per word. Produces the same output as `Encoder` for tokenizers that discard whitespace.

    Frequent words tend to appear early, so the cache stops accepting new entries at `WORD_CACHE_BYTES`.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        probe = pa.array([" It's  one\ttext,\r\nin 12 words ?\n"])
        if self.encode(probe) != super().encode(probe):
            raise ValueError(
                "this tokenizer's ids depend on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        word_ids = pa.concat_arrays(
            [self._word_ids, pa.array(map(self._encode_word, new_words), pa.binary())]
        )
        if dict_encoded.dictionary.nbytes + word_ids.nbytes <= WORD_CACHE_BYTES:
            self._words, self._word_ids = dict_encoded.dictionary, word_ids
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, word_ids.take(dict_encoded.indices[num_cached:])
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_word(self, word: str) -> bytes:
        """Encode one word. Lowercase ASCII words need no normalization or pre-tokenization, so they skip both."""
        if word.isascii() and word.isalpha() and word.islower():
            return _as_bytes(
                [token.id for token in self._tokenizer.model.tokenize(word)]
            )
        return _as_bytes(self._ids_of(word))


def _as_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class BestFitPacker:
    """Best-fit bin packer backed by a segment tree. Leaf `r` counts the open sequences with exactly `r` tokens free."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest sequence it fits in, or to a new one. Return the sequence ID and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        if free_space := self._least_room_from(length):
            sequence_id = self._with_room[free_space].pop()
            self._count(free_space, -1)
        else:
            sequence_id = self._opened
            free_space = self._capacity
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._count(free_space - length, 1)
        return sequence_id, self._capacity - free_space

    def _least_room_from(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the result into pieces of `capacity` tokens plus any remainder.

    Returns `PIECE_SCHEMA` rows, with `ids` encoded as little-endian uint32. A null or empty text yields only `end_id`.
    Every row is treated as a separate document, including duplicates and rows with a null `doc_id`. Other columns are
    ignored. `by_word` is much faster but requires a tokenizer that discards whitespace.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, CachedWordEncoder if by_word else Encoder, tokenizer_json
    )
    piece_type = arrow_type(PIECE_SCHEMA)
    end_bytes = _as_bytes([end_id])

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
            ):
                ids = text_ids + end_bytes
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, capacity):
                    length = min(capacity, num_tokens - start)
                    yield doc_id, start, length, num_tokens, ids[
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]

    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return texts.mapInArrow(
        lambda batches: to_batches(generate_pieces(batches), piece_type), PIECE_SCHEMA
    )


def choose_num_shards(docs: DataFrame) -> int:
    """Choose a shard count that uses the available parallelism, within the bounds on documents per shard."""
    num_docs = docs.count()
    usable_parallelism = min(
        get_parallelism(docs.sparkSession), num_docs // MIN_SHARD_DOCUMENTS
    )
    return max(1, usable_parallelism, ceil(num_docs / MAX_SHARD_DOCUMENTS))


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, based on `length`. Other columns are preserved.

    Pieces are partitioned round-robin rather than by key, so long or duplicated documents cannot cause skew. Each shard
    is totally ordered, so task retries produce the same assignments. A task keeps only its open sequences in memory.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        packer = BestFitPacker(capacity)
        for batch in batches:
            assignments = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            )
            local_sequence_ids, offsets = assignments.reshape(-1, 2).T
            batch_with_ids = batch.append_column(
                "sequence_id", pa.array(local_sequence_ids * shards + shard)
            )
            yield batch_with_ids.append_column("offset", pa.array(offsets))

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    tiebreakers = [name for name in pieces.columns if name != "length"]
    return (
        pieces.repartition(shards)
        .sortWithinPartitions(desc("length"), *tiebreakers)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, its pieces' `doc_ids` and `offsets`, and the concatenated `ids`.

    Sequences are padded to `capacity` unless their length is a power of two, which can be batched without padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length_expr = f"IF(bit_count(n_tokens) = 1, 0, {capacity} - int(n_tokens))"
    padding_expr = f"unhex(repeat('{_as_bytes([pad_id]).hex()}', {pad_length_expr}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"concat(aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)), {padding_expr}) AS ids",
    )


pickle_module_by_value(__name__)
