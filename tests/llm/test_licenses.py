import re
from random import Random
from re import _parser as regex_parser

import pytest

from cardwatch.llm import queries
from cardwatch.llm.licenses import (
    LicenseScanner,
    compile_signatures,
    scan_licenses,
    summarize_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    generate_text,
    with_clashing_columns,
)

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(compile_signatures())


def slow_base(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = {
        start: label
        for phrase, label in (
            (phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def generate_matching_text(parsed_regex, rng: Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    parts = []
    for opcode, argument in parsed_regex:
        match opcode.name:
            case "LITERAL":
                parts.append(chr(argument))
            case "NOT_LITERAL":
                parts.append("x")
            case "RANGE":
                parts.append(chr(rng.randint(*argument)))
            case "IN":
                parts.append(generate_matching_text([rng.choice(argument)], rng))
            case "BRANCH":
                parts.append(generate_matching_text(rng.choice(argument[1]), rng))
            case "SUBPATTERN" | "ASSERT":
                parts.append(generate_matching_text(argument[-1], rng))
            case _:
                min_repeats, max_repeats, subpattern = argument
                parts += [
                    generate_matching_text(subpattern, rng)
                    for _ in range(rng.randint(min_repeats, min(max_repeats, 2)))
                ]
    return "".join(parts)


def test_keyword_prefilter_has_no_false_negatives(scanner):
    signatures, rng = compile_signatures(), Random(1)
    assert len(signatures) > 250
    for signature in signatures:
        parsed_regex = regex_parser.parse(signature.pattern.pattern)
        for text in {generate_matching_text(parsed_regex, rng) for _ in range(12)}:
            assert (signature.label, signature.tier) in [
                detection[3:5] for detection in scanner.scan(text.encode())[1]
            ], text


@pytest.mark.parametrize(
    "text, standing",
    [
        ("Licensed under CC BY-NC-SA 4.0.", {"CC BY-NC-SA 4.0": "cc-by-nc-sa"}),
        (
            "Écrit: GNU General Public License, version 3.",
            {"GNU General Public License, version 3": "gpl-3.0"},
        ),
        (
            "the GNU Lesser General Public License",
            {"GNU Lesser General Public License": "lgpl"},
        ),
        (
            "// SPDX-License-Identifier: MIT-0",
            {"SPDX-License-Identifier: MIT-0": "mit-0"},
        ),
        (
            "GPLv2 or later; or the MIT license",
            {"GPLv2 or later": "gpl-2.0-or-later", "MIT license": "mit"},
        ),
        (
            "This is not licensed under the MIT License.",
            {"not licensed under the MIT License": None},
        ),
        (
            "https://www.apache.org/licenses/LICENSE-2.0",
            {"apache.org/licenses/LICENSE-2.0": "apache-2.0"},
        ),
        ("Er kam mit dem Zug. Submit license forms by noon.", {}),
    ],
)
def test_resolves_overlapping_matches(scanner, text, standing):
    detections = scanner.scan(text.encode())[1]
    assert {
        text[start:end]: label
        for start, end, _, label, *_, suppressed in detections
        if not suppressed
    } == standing


def test_rejects_rule_without_keyword():
    with pytest.raises(ValueError, match="needs a word"):
        compile_signatures([("name", 0.5, "any (this|that)")])


def test_base_phrase_matches_are_kept_alongside_more_specific_labels(spark):
    texts = [
        "CC BY-NC 4.0",
        "cc by cc by_CC\nBY",
        "émit license mit licenses MIT--License",
        *EDGE_CASE_TEXTS,
    ]
    texts.append((generate_text(1, 500) + " Apache License 2.0 ") * 300)
    docs = with_clashing_columns(documents(spark, texts))
    rows = (
        summarize_licenses(scan_licenses(docs.union(docs))).orderBy("doc_id").collect()
    )
    assert rows[::2] == rows[1::2] and [row[1:6] for row in rows[::2]] == list(
        map(slow_base, texts)
    )
    assert (rows[0][6:], rows[6][6:]) == (("cc-by,cc-by-nc", 0.85), ("", 0.0))
    assert summarize_licenses(scan_licenses(documents(spark, []))).collect() == []


def test_sample_data_matches_reference(spark, sample_dir):
    actual = collect_by_id(queries.license_labels(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        row = actual[doc.doc_id]
        assert row[1:6] == slow_base(doc.text)
        assert bool(row.labels) == (row.n_base > 0 or "All rights reserved" in doc.text)
