"""Exact token counts for a SentencePiece BPE model, computed by a compiled transducer without materializing tokens."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from cardwatch.llm.columns import null_to_empty
from cardwatch.llm.transducer import TEXT_SEPARATOR, START_STATE, Transducer
from cardwatch.llm.workers import cache_per_worker, slice_text_batches
from cardwatch.session import pickle_module_by_value

SPACE_MARK = "▁"
CHUNKS_PER_SCAN = 4096
_PROBE_TEXTS = (
    "  Two  spaces\tand a\nbreak ",
    "ﬁne ＡＢ é \U0001fae0",
    "unbelievably internationalized 12345",
)


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load mergeable piece scores. The model must be BPE with byte fallback, a leading space and no normalization."""
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if count_tokens_per_text(Transducer(scores), _PROBE_TEXTS).tolist() != [
        len(model.encode(probe)) for probe in _PROBE_TEXTS
    ]:
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback")
    return scores


def count_tokens_per_text(transducer: Transducer, texts: Sequence[str]) -> np.ndarray:
    """Scan texts as one stream, each prefixed with a separator and leading space, and sum the count deltas per text."""
    prefixed_texts = [f"\0 {text}" if text else "\0" for text in texts]
    starts = np.cumsum([0, *map(len, prefixed_texts[:-1])])
    stream = "".join(prefixed_texts)
    chars_per_scan = CHUNKS_PER_SCAN * transducer.chunk
    counts = np.zeros(len(texts), np.int64)
    state = START_STATE
    for offset in range(0, len(stream), chars_per_scan):
        segment = stream[offset : offset + chars_per_scan].replace(" ", SPACE_MARK)
        symbols = transducer.symbol_of[
            np.frombuffer(segment.encode("utf-32-le"), "<u4")
        ]
        first, end = np.searchsorted(starts, [offset + 1, offset + len(symbols)])
        local_starts = starts[first - 1 : end] - offset
        symbols[local_starts[local_starts >= 0]] = TEXT_SEPARATOR
        deltas, state = transducer.scan(symbols, state)
        counts[first - 1 : end] += np.add.reduceat(
            deltas, local_starts.clip(min=0), dtype=np.int64
        )
    return counts


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, including duplicates, in one pass without a shuffle.

    BOS and EOS tokens are not counted, and their literal strings are treated as ordinary text. A null or empty `text`
    has zero tokens. Other columns are ignored.
    """
    get_transducer = cache_per_worker(
        docs.sparkSession, Transducer, load_piece_scores(model_path)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = count_tokens_per_text(get_transducer(), batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    text = null_to_empty("text")
    texts = docs.select(
        col("doc_id").cast("long"), octet_length(text).cast("long"), text
    )
    return texts.toDF("doc_id", "n_bytes", "text").mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


pickle_module_by_value(__name__)
