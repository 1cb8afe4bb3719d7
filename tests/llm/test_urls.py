from collections import Counter
from itertools import combinations
from random import Random

import pytest

from cardwatch.llm import queries
from cardwatch.llm.urls import (
    ALLOW,
    BLOCK,
    RuleMiningConfig,
    classify_urls,
    mine_rules,
    create_url_list,
)
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    uses_python_worker,
    with_clashing_columns,
)

PAGE = "page_id long, url string"
LABEL = "page_id long, verdict string"


def test_longest_matching_url_list_entry_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "ftp://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?to=/": ("example.net", "", None, ALLOW),
        "http://example.planet/": ("example.planet", "/", None, ALLOW),
        "http://example.com/de/a#b?c": (
            "example.com",
            "/de/a",
            "example.com/de/",
            BLOCK,
        ),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "x?y://É.org/fr/\nhttp://b.net/": (
            "É.org",
            "/fr/\nhttp://b.net/",
            "org/fr/",
            ALLOW,
        ),
        "http://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_clashing_columns(make_df(spark, PAGE, enumerate(cases)))
    classified_df = classify_urls(
        pages_df.union(pages_df),
        create_url_list(spark, queries.URL_LIST),
        make_df(spark, LABEL, [(0, None)]),
    )
    expected = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    assert sorted(row[:5] for row in classified_df.collect()) == sorted(expected * 2)
    assert not uses_python_worker(classified_df)


def test_rules_mined_from_noisy_labels_classify_held_out_urls(spark):
    rng, pages, ground_truth = Random(1), [], {}
    for page_id in range(3000):
        first = rng.choice(["free", "daily", "open", "casino"])
        second = rng.choice(["pills", "books", "news"])
        path_segment = rng.choice(["shop", "wiki", "blog"])
        pages.append(
            (page_id, f"https://{first}-{second}.example/{path_segment}/{page_id}")
        )
        should_block = (
            first == "casino"
            or (first, second) == ("free", "pills")
            or (second, path_segment) == ("pills", "shop")
        )
        ground_truth[page_id] = BLOCK if should_block else ALLOW
    labels = [
        (n, ground_truth[n] if rng.random() > 0.04 else rng.choice([ALLOW, BLOCK]))
        for n in range(2000)
    ]
    predictions = collect_by_id(
        classify_urls(
            make_df(spark, PAGE, pages),
            create_url_list(spark, []),
            make_df(spark, LABEL, labels),
        )
    )
    assert (
        sum(predictions[n].verdict == ground_truth[n] for n in range(2000, 3000)) >= 990
    )
    assert all(
        row.confidence >= 0.9 for row in predictions.values() if row.verdict == BLOCK
    )


@pytest.mark.parametrize("max_tokens", [RuleMiningConfig.max_tokens, 1])
def test_mined_rules_match_exhaustive_search(spark, max_tokens):
    rng = Random(2)
    token_sets = [set(rng.sample("abcdef", rng.randint(0, 4))) for _ in range(400)]
    examples = [
        (tokens, BLOCK if {"a", "b"} <= tokens or rng.random() < 0.1 else ALLOW)
        for tokens in token_sets
    ]
    strong_rules = {}
    for tokens in (
        tokens for size in range(1, 5) for tokens in combinations("abcdef", size)
    ):
        matching_labels = [
            verdict for example, verdict in examples if example.issuperset(tokens)
        ]
        for verdict in (ALLOW, BLOCK):
            if (support := matching_labels.count(verdict)) >= 10 and support / len(
                matching_labels
            ) >= 0.8:
                strong_rules[tokens, verdict] = support / len(matching_labels), support
    expected = {
        (tokens, verdict, *metrics)
        for (tokens, verdict), metrics in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), [0])[0] < metrics[0]
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    examples_df = make_df(
        spark,
        "tokens array<string>, verdict string",
        [(list(tokens), label) for tokens, label in examples],
    )
    rules = mine_rules(
        examples_df, RuleMiningConfig(min_confidence=0.8, max_tokens=max_tokens)
    ).collect()
    assert (
        {
            (tuple(rule.tokens), rule.verdict, rule.confidence, rule.support)
            for rule in rules
        }
        == expected
        != set()
    )


def test_mined_rules_match_exhaustive_search_for_long_urls(spark):
    rng, counts = Random(3), Counter()
    token_lists = [
        sorted(rng.sample("abcdefghijklmno", rng.choice([3, 5, 13, 14])))
        for _ in range(60)
    ]
    examples = [
        (tokens, BLOCK if {"a", "b"} <= set(tokens) or rng.random() < 0.1 else ALLOW)
        for tokens in token_lists
    ]
    for tokens, verdict in examples:
        counts.update(
            (subset, verdict)
            for size in range(1, 15)
            for subset in combinations(tokens, size)
        )
    confidences = {
        key: count / (counts[key[0], ALLOW] + counts[key[0], BLOCK])
        for key, count in counts.items()
    }
    strong_rules = {
        key: confidence
        for key, confidence in confidences.items()
        if counts[key] >= 10 and confidence >= 0.9
    }
    expected = {
        (tokens, verdict, confidence, counts[tokens, verdict])
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in combinations(tokens, len(tokens) - 1)
        )
    }
    rules = mine_rules(
        make_df(spark, "tokens array<string>, verdict string", examples)
    ).collect()
    assert (
        {
            (tuple(rule.tokens), rule.verdict, rule.confidence, rule.support)
            for rule in rules
        }
        == expected
        != set()
    )


def test_finds_token_combination_despite_long_url_template(spark):
    # These URLs are synthetic. Individually, each template token is more informative than "free" or "pills".
    template = "/".join(map("".join, combinations("abcdefghij", 2)))
    slugs = ["free-pills", "free-books", "daily-pills"] * 20
    urls = [
        f"http://shop.example/{template}/{slug}"
        for slug in slugs + ["daily-books"] * 60
    ]
    urls += ["http://casino.example/"] * 80
    labels = [
        (n, BLOCK if "free-pills" in url or "casino" in url else ALLOW)
        for n, url in enumerate(urls)
    ]
    pages_df = make_df(
        spark, PAGE, enumerate([*urls, "http://other.example/pills/for/free"])
    )
    prediction = collect_by_id(
        classify_urls(
            pages_df, create_url_list(spark, []), make_df(spark, LABEL, labels)
        )
    )[len(urls)]
    assert (prediction.verdict, prediction.learnt_rule) == (
        BLOCK,
        "path:free path:pills",
    )


def test_empty_input(spark):
    classified_df = classify_urls(
        make_df(spark, PAGE, []),
        create_url_list(spark, queries.URL_LIST),
        make_df(spark, LABEL, []),
    )
    assert classified_df.collect() == []


def test_sample_data_matches_reference(spark, sample_dir):
    actual = collect_by_id(queries.url_verdicts(spark, sample_dir))
    pages = queries.read_table(spark, sample_dir, "pages").collect()
    assert len(actual) == len(pages)
    for page in pages:
        row = actual[page.page_id]
        assert f"://{row.host}{row.path}" in page.url
        matches = [
            (host + path, verdict)
            for verdict, host, path in queries.URL_LIST
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matches, key=lambda match: len(match[0]), default=(None, row.verdict)
        )
