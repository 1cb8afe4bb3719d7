"""All names, numbers and credentials in this module are synthetic test data."""

import re
from collections import Counter

import pytest

from cardwatch.llm import queries
from cardwatch.llm.person_names import (
    FAMILY,
    FEMALE,
    FEMALE_FAMILY,
    GIVEN_NAMES,
    MALE,
    infer_surname_style,
    get_lexicon,
)
from cardwatch.llm.pii import replace_personal_data
from cardwatch.llm.pii_detection import find_mentions
from cardwatch.llm.surrogates import generate_candidate, format_surrogate
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)

KEY = b"made up for the test"
EXAMPLES = [
    ("email", "Write to ", "j.doe+news@mail.example.org", "."),
    ("email", "", "почта@пример.example", ""),
    ("phone", "Call ", "+1 (415) 555-0132", " 24 hours"),
    ("phone", "", "415-555-0132", "."),
    ("phone", "", "+7 912 000-11-22", ","),
    ("card", "Card ", "4111 1111 1111 1111", "."),
    ("card", "", "378282246310005", ""),
    ("iban", "", "DE89 3704 0044 0532 0130 00", " EUR"),
    ("ssn", "", "123-45-6789", ""),
    ("ipv4", "from ", "203.0.113.77", ":8080"),
    ("ipv6", "", "2001:0db8:0000:0000:0000:ff00:0042:8329", ""),
    ("mac", "", "00:00:5E:00:53:AF", ""),
    ("secret", "password=", "0a1b2c3d4e5f6a7b8c", " and"),
    ("secret", 'API_KEY: "', "Made-Up-Key-123", '"'),
    ("secret", "AKIA", "MADEUPFORTEST123", ""),
    ("secret", "eyJ", "MadeUpHead1.MadeUpClaims2.MadeUpSignature3", ""),
    ("birth_date", "Born on ", "1984-02-29", "."),
    ("birth_date", "geboren am ", "31.12.1970", " in"),
    ("birth_date", "DOB: ", "12/31/1970", ""),
]


def redact_texts(spark, texts, key=KEY) -> list[str]:
    return [
        row.text
        for row in replace_personal_data(documents(spark, texts), key)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("kind, before, value, after", EXAMPLES)
def test_surrogate_preserves_pii_type_and_format(kind, before, value, after):
    text = before + value + after
    [mention] = find_mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, value)
    for attempt in range(4):
        surrogate = format_surrogate(
            value,
            kind,
            mention.value,
            generate_candidate(KEY, kind, mention.value, mention.style, attempt),
        )
        assert surrogate != value and re.sub(r"\w", "x", surrogate) == re.sub(
            r"\w", "x", value
        )
        assert [char.isascii() for char in surrogate] == [
            char.isascii() for char in value
        ]
        assert [
            detected[:3] for detected in find_mentions(before + surrogate + after)
        ] == [mention[:3]]


@pytest.mark.parametrize(
    "street, shape",
    [
        ("221 Old Mill Road", r"[1-9]\d\d \w+ \w+ Road"),
        ("Lindenstraße 14", r"\w+straße [1-9]\d"),
        ("7, rue de la Grange", r"[1-9], rue de la \w+"),
        ("Calle del Olmo, 23", r"Calle del \w+, [1-9]\d"),
        ("ул. Лесная, д. 5", r"ул\. [А-Я][а-я]+, д\. [1-9]"),
    ],
)
def test_street_surrogate_preserves_street_type_and_replaces_name(street, shape):
    [mention] = find_mentions(f"to {street}.")
    assert (mention.kind, mention.value) == ("street", street)
    for attempt in range(6):
        surrogate = format_surrogate(
            street,
            "street",
            street,
            generate_candidate(KEY, "street", street, "", attempt),
        )
        assert re.fullmatch(shape, surrogate) and not re.search(
            "Old|Mill |Linden|Grange|Olmo|Лесная", surrogate
        )
        assert [detected.value for detected in find_mentions(surrogate)] == [surrogate]


@pytest.mark.parametrize(
    "text",
    [
        "Order 4111111111111112 of 2024-03-01 cost 1,234,567.89 in version 1.2.3.4.5 or 999.1.1.1.",
        "Meet @noon at 12:30:45 on 127.0.0.1. Password: required. The Great Wall. Anna. The end.",
        "Wall Street fell 3 points on 01.02.2003. An idea born on 30.02.1999 needs 2 More Roads and a rue de rien.",
        "a." * 100_000 + "@" + "1" * 100_000 + "Aa " * 50_000 + "token" * 50_000 + "=",
    ],
    ids=["numbers", "words", "places and dates", "long"],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Hartwell met Mr. Quill. Later Hartwell thanked Quill, and Anna left.",
        "Dr. John Hartwell",
        "Ольга Рябинина и Иван Рябинин",
        "Ελένη Σταυροπούλου",
    ]
    first, second, russian, greek = redact_texts(spark, texts)
    coreference_pattern = (
        r"(\w+) (\w+) met Mr\. (\w+)\. Later \2 thanked \3, and \1 left\."
    )
    anna, hartwell, quill = re.fullmatch(coreference_pattern, first).groups()
    john = re.fullmatch(rf"Dr\. (\w+) {hartwell}", second)[1]
    olga, female_surname, _, ivan, male_surname = russian.lower().split()
    assert (
        len({anna, hartwell, quill, john} - {"Anna", "Hartwell", "Quill", "John"}) == 4
    )
    assert [GIVEN_NAMES[name.lower()] for name in (anna, john, olga, ivan)] == [
        FEMALE,
        MALE,
        FEMALE,
        MALE,
    ]
    assert (infer_surname_style(female_surname), infer_surname_style(male_surname)) == (
        FEMALE_FAMILY,
        FAMILY,
    )
    assert get_lexicon(female_surname) is get_lexicon("я") and get_lexicon(
        greek
    ) is get_lexicon("ω")


def test_introduced_names_and_birth_dates_are_replaced_consistently_across_formats(
    spark,
):
    text = "My name is Tamsin Okoro, born 1970-12-31. OKORO, Tamsin: DOB 12/31/1970, geboren am 31.12.1970."
    [redacted] = redact_texts(spark, [text])
    given_name, surname, year, month, day = re.match(
        r"My name is (\w+) (\w+), born (\d+)-(\d+)-(\d+)", redacted
    ).groups()
    assert redacted.endswith(
        f"{surname.upper()}, {given_name}: DOB {month}/{day}/{year}, geboren am {day}.{month}.{year}."
    )
    assert not re.search("(?i)tamsin|okoro|1970-12-31", redacted)


def test_surrogates_are_deterministic_per_normalized_value_and_key(spark):
    texts = ["+1 (415) 555-0132", "415.555.0132", "Jo@Example.org", "jo@example.org"]
    long_phone, short_phone, mixed_case, lower_case = redacted = redact_texts(
        spark, texts
    )
    assert (
        re.sub(r"\D", "", long_phone) == "1" + re.sub(r"\D", "", short_phone)
        and mixed_case == lower_case
    )
    assert redact_texts(spark, texts[::-1]) == redacted[::-1]
    assert set(redact_texts(spark, texts, b"another")).isdisjoint(redacted + texts)


def test_surrogates_are_unique_and_disjoint_from_inputs_in_small_value_spaces(spark):
    addresses = [
        f"{a}@{b}.org" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"
    ]
    names = [f"Mr. K{a}{b}son" for a in "aeiou" for b in "bcdfghklmnprstvz"] + [
        "Mr. Smith"
    ]
    redacted = redact_texts(spark, addresses + names)
    assert len(set(redacted)) == len(redacted) and set(redacted).isdisjoint(
        addresses + names
    )


def test_edge_case_rows(spark):
    long_text = (generate_text(1, 200) + " a@b.org \U0001f600 Mrs. Quill ") * 500
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, long_text, "x")
    ] * 2
    docs_df = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    result_df = replace_personal_data(docs_df, KEY)
    assert result_df.columns == [*docs_df.columns, "replacements"]
    first, second, *unchanged = result_df.orderBy("doc_id").collect()
    assert [row[:3] for row in unchanged] == rows[:-2] and first == second
    surrogate_counts = Counter(
        first.text[span.start : span.end] for span in first.replacements
    )
    assert list(surrogate_counts.values()) == [500, 500]
    address, name = surrogate_counts
    assert (
        first.text
        == long_text.replace("a@b.org", address).replace("Quill", name)
        != long_text
    )
    assert replace_personal_data(documents(spark, []), KEY).collect() == []


def test_replaces_pii_in_sample_data(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\+1 \(\d+\) \S+|\d+\.\d+\.\d+\.\d+|AKIA\w+|password=\w+|token = \S+"
    )
    actual = collect_by_id(queries.surrogate_texts(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        pii_values = pii_pattern.findall(doc.text)
        assert not any(value in actual[doc.doc_id].text for value in pii_values)
        assert (
            pii_values
            or re.search(r"\d{16}", doc.text)
            or actual[doc.doc_id].text == doc.text
        )
