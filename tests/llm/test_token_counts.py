import inspect
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardwatch.llm import queries, token_counts, transducer
from cardwatch.llm.token_counts import (
    count_tokens_per_text,
    count_tokens,
    load_piece_scores,
)
from cardwatch.llm.transducer import Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.get_tokenizer_path(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    return lambda texts: [len(model.encode(text or "")) for text in texts]


@pytest.fixture(scope="module", params=[4, 128])
def compiled(request, model_path) -> Transducer:
    return Transducer(load_piece_scores(model_path), chunk=request.param)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.text("aeinst -=*\r;)▁", max_size=300), min_size=1, max_size=5
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(compiled, library, texts):
    assert count_tokens_per_text(compiled, texts).tolist() == library(texts)


def test_counts_match_sentencepiece_for_code_and_concatenated_tokens(
    compiled, library, model_path
):
    rng = Random(1)
    pieces = list(load_piece_scores(model_path))
    texts = [
        inspect.getsource(Random),
        *("".join(rng.choices(pieces, k=12)) for _ in range(500)),
    ]
    assert count_tokens_per_text(compiled, texts).tolist() == library(texts)


def test_counts_match_sentencepiece_for_long_runs_with_prefix_dependent_state(
    compiled, library
):
    patterns = ("a", " ", "-", "ab", "the", "=*")
    texts = [
        prefix + pattern * repeats
        for pattern in patterns
        for prefix in ("", "x.")
        for repeats in (257, 300, 1001)
    ]
    assert count_tokens_per_text(compiled, texts).tolist() == library(texts)


def test_state_is_preserved_across_scans_and_cache_resets(
    model_path, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 4)
    monkeypatch.setattr(transducer, "REMEMBERED_STATES", 20)
    monkeypatch.setattr(transducer, "TRANSITION_SLOTS", 16)
    texts = [
        generate_text(1, 200),
        "",
        "x" * 62,
        "a" * 333,
        *(generate_text(seed, 3) for seed in range(80)),
    ]
    assert count_tokens_per_text(
        Transducer(load_piece_scores(model_path), chunk=16), texts
    ).tolist() == library(texts)


def test_edge_case_rows(spark, model_path, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 300) * 400]
    docs_df = with_clashing_columns(documents(spark, texts))
    expected = [
        (n, len((text or "").encode()), num_tokens)
        for n, (text, num_tokens) in enumerate(zip(texts, library(texts)))
    ]
    assert sorted(
        map(tuple, count_tokens(docs_df.union(docs_df), model_path).collect())
    ) == sorted(expected * 2)
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_counts_match_sentencepiece_for_sample_data(spark, sample_dir, library):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    actual = collect_by_id(queries.document_token_counts(spark, sample_dir))
    expected = library([doc.text for doc in docs])
    assert [actual[doc.doc_id][2:] for doc in docs] == [
        (num_tokens, num_tokens > 4096) for num_tokens in expected
    ]
