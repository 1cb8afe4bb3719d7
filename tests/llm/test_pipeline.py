from collections import Counter

import pytest

import corpus_pipeline
from cardwatch.llm import queries
from cardwatch.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_mixing import reference_sample_counts


def test_each_stage_transforms_previous_stage_output(spark):
    # The email address is synthetic test data.
    footer = "Subscribe to our newsletter"
    address = "jo@example.org"
    rows = [(n, f"{generate_text(n, 60)}\n{footer}", "a") for n in range(30)] + [
        (n, generate_text(n, 60), None) for n in range(30, 45)
    ]
    rows += [
        (50, generate_text(50, 9000), "a"),
        (51, generate_text(50, 9000) + " the end", "a"),
        (52, rows[30][1], "a"),
        rows[31],
    ]
    rows += [(53, f"{generate_text(53, 40)} {address}", None), (54, "spam " * 99, "a")]
    rows += [(100 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_clashing_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).selectExpr("*", "0L AS n_chars")
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    cleaned, deduplicated, redacted, mixed, pieces = results

    assert sorted(doc.doc_id for doc in cleaned) == sorted(
        [*range(45), 31, 50, 51, 52, 53]
    )
    assert not any(footer in doc.text for doc in cleaned)
    assert (
        sorted(doc.doc_id for doc in deduplicated)
        == sorted(doc.doc_id for doc in redacted)
        == [*range(45), 50, 53]
    )
    assert [doc.doc_id for doc in set(redacted) - set(deduplicated)] == [53]
    assert all(
        doc.n_chars == len(doc.text) and address not in doc.text for doc in mixed
    )
    assert set(mixed) <= set(redacted)
    assert Counter(doc.doc_id for doc in mixed) == reference_sample_counts(
        [doc[:3] for doc in redacted]
    )
    assert Counter(doc.doc_id for doc in mixed if doc.source is None) == dict.fromkeys(
        [*range(30, 45), 53], 3
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        doc.doc_id for doc in mixed
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    def run_pipeline(second_condition):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("first", make_filter_stage("doc_id > 0")),
                ("second", make_filter_stage(second_condition)),
            ],
        )
        return corpus_pipeline.run_resumably(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    failing_condition = "assert_true(doc_id < 2, 'stopped half way') IS NULL"
    with pytest.raises(Exception, match="stopped half way"):
        run_pipeline(failing_condition)
    for _ in range(2):
        assert [doc.text for doc in run_pipeline("doc_id < 2").collect()] == ["b"]
    assert stage_calls == ["doc_id > 0", failing_condition, "doc_id < 2"]


def test_sample_data_is_packed_with_high_utilization(spark, sample_dir):
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    num_tokens, num_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens > 0.98 * num_sequences * queries.SEQUENCE_TOKENS
