from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm import queries
from cardwatch.llm.packing import (
    BestFitPacker,
    CachedWordEncoder,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    choose_num_shards,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)


def decode_token_ids(blob: bytes) -> list[int]:
    return np.frombuffer(blob, "<u4").tolist()


def assert_gapless(pieces, capacity) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_packer_matches_linear_search(case):
    capacity, lengths = case
    packer, free_space = BestFitPacker(capacity), {}
    for length in lengths:
        best_fit = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence_id, offset = packer.place(length)
        assert free_space.get(sequence_id, capacity) == best_fit == capacity - offset
        free_space[sequence_id] = best_fit - length


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8).place(9)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    path = queries.get_tokenizer_path(name)
    capacity = 48
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed) for seed in range(60)),
        generate_text(0, 20_000),
    ]
    pieces_df = tokenize_and_split(
        with_clashing_columns(documents(spark, texts)),
        path,
        capacity,
        end_id=1,
        by_word=by_word,
    )
    packed_df = pack_pieces(pieces_df, capacity, shards=3)
    rows = sorted(packed_df.collect(), key=lambda piece: piece.start)
    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df, capacity, pad_id=7).collect()
    }

    restored = defaultdict(list)
    for piece in rows:
        assert piece.start == len(restored[piece.doc_id])
        assert (
            piece.length == capacity or piece.start + piece.length == piece.doc_tokens
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        assert restored[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    for sequence_id, length in assert_gapless(rows, capacity).items():
        assert sequences[sequence_id][length:] == [7] * (
            0 if length.bit_count() == 1 else capacity - length
        )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [(0, 0, 1, 4, b"\1" * 16), (1, 0, 2, 3, b"\1" * 12)]
    packed_df = make_df(
        spark,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
        rows,
    )
    assert {
        row.n_tokens: len(decode_token_ids(row.ids))
        for row in assemble_sequences(packed_df, 16, 0).collect()
    } == {4: 4, 3: 16}


def test_word_encoder_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(
            Tokenizer.from_file(
                queries.get_tokenizer_path("byte_bpe_50k.json")
            ).to_str()
        )


def test_duplicate_rows_and_null_ids_are_packed_as_separate_documents(spark):
    docs_df = make_df(
        spark, DOCUMENT_SCHEMA, [(1, "a b", None)] * 3 + [(None, "c", None)]
    )
    pieces = pack_pieces(
        queries.build_default_pieces(docs_df), 2048, choose_num_shards(docs_df)
    ).collect()
    assert [(piece.doc_id, piece.offset) for piece in pieces] == [
        (1, 0),
        (1, 3),
        (1, 6),
        (None, 9),
    ]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        pack_pieces(
            queries.build_default_pieces(docs_df), 2048, choose_num_shards(docs_df)
        ).collect()
        == []
    )


def test_sample_data_is_packed_losslessly_with_high_utilization(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    token_ids = {
        doc.doc_id: [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            np.array(
                token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
            ).tobytes()
        )
    sequence_lengths = assert_gapless(pieces, 2048)
    assert (
        sum(map(len, token_ids.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 2048 * len(sequence_lengths)
    )
