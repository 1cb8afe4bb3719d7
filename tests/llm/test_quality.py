from collections import Counter, defaultdict
from random import Random

from cardwatch.llm import queries
from cardwatch.llm.quality import QualityRules, clean_documents, evaluate_documents
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    split_words,
)


def slow_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng, passage = Random(1), generate_text(1, 9)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=length))
        for length in range(5, 120, 3)
    ]
    boundary_texts = [
        f"{passage} {generate_text(2, filler_length)} {passage}"
        for filler_length in (41, 42)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        "x " * 8,
        "x " * 9,
        "#a|\n \n \n#a|\r\n#a|",
        generate_text(3, 20_000) * 2,
    ]
    actual = collect_by_id(
        evaluate_documents(corpus.with_clashing_columns(documents(spark, texts)))
    )
    assert [actual[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(slow_measures, texts)
    )
    assert [actual[texts.index(text)].kept for text in boundary_texts] == [False, True]


def test_line_frequency_counts_distinct_texts_per_host(spark):
    banner = "This site uses cookies, all {} of them, to give you the best experience that any site has ever given."
    bodies = [generate_text(seed, 30) for seed in range(9)]
    rows = [(n, f"{banner.format(n)}\n{bodies[n]}\n\n---", "a") for n in range(3)]
    rows += [(3, banner.format(3).upper() + "\nHello there", "a")]
    rows += [
        (n, f"{banner}\n{banner}\n{bodies[n]}\n{generate_text(n + 50, 200)}", "b")
        for n in (4, 5, 6)
    ]
    rows += [(n, bodies[8], None) for n in range(10, 30)] + [
        (10, bodies[8], None),
        (None, bodies[7], None),
        (31, None, None),
    ]
    docs_df = corpus.with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    rules = QualityRules(max_line_documents=3)

    cleaned_df = clean_documents(docs_df, rules)
    expected = [(n, f"{bodies[n]}\n\n---", "a") for n in range(3)] + rows[4:-1]
    assert cleaned_df.columns == docs_df.columns and not corpus.uses_python_worker(
        cleaned_df
    )
    assert Counter(row[:3] for row in cleaned_df.collect()) == Counter(expected)
    evaluated = evaluate_documents(docs_df, rules).collect()
    assert Counter(row.doc_id for row in evaluated if row.kept) == Counter(
        row[0] for row in expected
    )
    assert [
        (row.doc_id, row.base_failed, row.removed_lines)
        for row in evaluated
        if row.depleted
    ] == [(3, False, 1)]


def test_keeps_low_frequency_line_on_large_host(spark):
    docs_df = documents(
        spark,
        [
            ("A quoted line\n" if seed < 5 else "") + generate_text(seed, 30)
            for seed in range(50)
        ],
    )
    for max_share, expected_count in ((0.1, 0), (0.09, 5)):
        evaluated_df = evaluate_documents(
            docs_df, QualityRules(max_line_documents=2, max_line_share=max_share)
        )
        assert evaluated_df.filter("removed_lines > 0").count() == expected_count


def test_removes_footer_on_small_and_large_hosts(spark):
    footer, quote, rows = generate_text(-5000, 25, 25), generate_text(-5001, 8), []
    for source, num_pages in (("small", 20), ("hot", 2000)):
        texts = [footer] + [
            generate_text(n, 30) + (f"\n{quote}\n{footer}" if n < 10 else "")
            for n in range(num_pages)
        ]
        rows += [(len(rows) + n, text, source) for n, text in enumerate(texts)]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    expected = [
        (n, text.removesuffix(f"\n{footer}"), source)
        for n, text, source in rows
        if text != footer
    ]
    assert sorted(map(tuple, clean_documents(docs_df).collect())) == expected
    assert sorted(
        row.doc_id for row in evaluate_documents(docs_df).filter("NOT kept").collect()
    ) == [0, 21]


def test_near_duplicates_count_once_and_only_footer_is_removed(spark):
    footer = "Subscribe to our newsletter"
    bodies = [generate_text(seed, 40) for seed in range(10)]
    for length, num_copies in ((45, 15), (300, 400)):
        words = generate_text(length, length).split(" ")
        for copy_index in range(num_copies):
            position = 7 * copy_index % len(words)
            bodies.append(
                " ".join(
                    [
                        *words[:position],
                        generate_text(1000 + copy_index, 1),
                        *words[position:],
                    ]
                )
            )
    cleaned_df = clean_documents(
        documents(spark, [f"{body}\n{footer}" for body in bodies])
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == bodies


def test_empty_input(spark):
    assert (
        clean_documents(documents(spark, [])).collect()
        == evaluate_documents(documents(spark, [])).collect()
        == []
    )


def test_sample_data_matches_reference(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    normalized_lines = {
        doc: [
            "".join(filter(str.isalpha, line)) for line in doc.text.lower().split("\n")
        ]
        for doc in docs
    }
    texts_by_source_line = defaultdict(set)
    for doc in docs:
        for line in normalized_lines[doc]:
            texts_by_source_line[doc.source, line].add(doc.text)
    actual = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for doc in docs:
        removed_lines = [
            line
            for line in normalized_lines[doc]
            if line and len(texts_by_source_line[doc.source, line]) > 10
        ]
        total_letters = sum(map(len, normalized_lines[doc]))
        removed_letters = sum(map(len, removed_lines))
        metrics = slow_measures(doc.text)
        depleted = removed_letters > 0 and total_letters - removed_letters < max(
            40, 0.2 * total_letters
        )
        assert actual[doc.doc_id][1:] == (
            *metrics,
            not (metrics[-1] or depleted),
            removed_letters,
            len(removed_lines),
            depleted,
        )
