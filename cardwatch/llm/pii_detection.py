"""Detect PII and secrets in a text using regular expressions, checksums and name lists."""

import re
from collections.abc import Callable, Iterator
from datetime import date
from ipaddress import ip_address
from typing import NamedTuple

from cardwatch.llm.person_names import (
    GIVEN_NAMES,
    INTRODUCTIONS,
    TITLES,
    infer_surname_style,
)
from cardwatch.session import pickle_module_by_value

# Identify phone numbers by this many trailing digits, so they match with or without a country code.
PHONE_DIGITS = 9


class Mention(NamedTuple):
    """A detected span, in code points. `kind` and `value` identify the entity regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str
    style: str = ""


def alphanumerics(text: str) -> str:
    """Remove non-alphanumeric characters."""
    return "".join(filter(str.isalnum, text))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalize_card(text: str) -> str | None:
    digits = alphanumerics(text)
    return None if luhn_remainder(digits) else digits


def _normalize_iban(text: str) -> str | None:
    iban = alphanumerics(text)
    return iban if iban_remainder(iban) == 1 else None


def _normalize_ip_address(text: str) -> str | None:
    try:
        address = ip_address(text)
    except ValueError:
        return None
    return None if address.is_loopback or address.is_unspecified else address.exploded


def _normalize_phone(text: str) -> str | None:
    digits = alphanumerics(text)
    return digits[-PHONE_DIGITS:] if PHONE_DIGITS <= len(digits) <= 15 else None


def _validate_secret(text: str) -> str | None:
    return None if text.isalpha() and (text.islower() or text.istitle()) else text


def infer_date_format(text: str) -> str:
    """Infer a numeric date's `strftime` format. Dates with slashes are month-first unless that field exceeds 12."""
    if text[:4].isdigit():
        return "%Y-%m-%d"
    return (
        "%m/%d/%Y"
        if text[2] == "/" and int(text[:2]) <= 12
        else text[2].join(["%d", "%m", "%Y"])
    )


def _normalize_date(text: str) -> str | None:
    fields = dict(
        zip(
            re.findall("[Ymd]", infer_date_format(text)),
            map(int, re.findall("[0-9]+", text)),
        )
    )
    try:
        return date(fields["Y"], fields["m"], fields["d"]).isoformat()
    except ValueError:
        return None


_UPPERCASE = "A-ZÀ-ÖØ-ÞČŁŚŠŻŽΆ-ΫЁЄІЇА-Я"
_LOWERCASE = "a-zß-öø-ſά-ώа-џ"

# Street types by position (after the name, as a suffix or before the name), and the particles that connect them.
_STREET_TYPES_AFTER = "Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd"
_STREET_SUFFIXES = "straße|strasse|str|weg|gasse|allee|platz"
_STREET_TYPES_BEFORE = (
    "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida|[Уу]лица|ул|[Пп]роспект"
)
_STREET_PARTICLES = "de|del|des|du|la|las|los"
STREET_WORD = rf"\b(?:{_STREET_TYPES_AFTER}|{_STREET_TYPES_BEFORE}|{_STREET_PARTICLES}|д)\b|(?:{_STREET_SUFFIXES})\b"
_PROPER_NOUN = rf"[{_UPPERCASE}][{_LOWERCASE}]{{2,40}}"
_COMPOUND_STREET = rf"{_PROPER_NOUN}(?:{_STREET_SUFFIXES})\.?"
_PREFIXED_STREET = rf"(?:{_STREET_TYPES_BEFORE})\.? (?:(?:{_STREET_PARTICLES}) ){{0,2}}{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN})?"

_BIRTH_DATE_KEYWORDS = "born(?: on)?|date of birth|birth ?date|dob|geboren am|née? le|nacid[oa] el|дата рождения"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}[./-][0-9]{{2}}[./-]{_YEAR_PATTERN}"
_ALONE = r"(?<![\w+-])(?<![0-9][.,])"
_DONE = r"(?!\w|[.,-][0-9])"
_SECRET_KEYWORDS = (
    r"pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|secret|private)[_-]?key"
)
_KEY_PREFIXES = (
    *"ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- AIza".split(),
    "Bearer ",
)
_AREA_CODE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"

# Maps prefilter substrings to (kind, pattern, normalizer) detectors, which run only if the text contains one of them.
# The normalizer validates a match and returns its value. If a pattern has a capture group, the mention covers only
# that group. For matches at the same offset, the first detector takes precedence.
DETECTORS: dict[tuple[str, ...], list[tuple[str, str, Callable[[str], str | None]]]] = {
    ("@",): [
        (
            "email",
            r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
            str.lower,
        )
    ],
    ("=", ":"): [
        (
            "secret",
            rf"""(?i)(?:{_SECRET_KEYWORDS})["']? ?[=:] ?["']?([^\s"',;]{{5,}}[^\s"',;.])""",
            _validate_secret,
        ),
        ("mac", r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![\w:])", str.lower),
        (
            "ipv6",
            r"(?<![\w:])[23Ff][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
            _normalize_ip_address,
        ),
    ],
    ("AKIA", "ASIA"): [("secret", r"\bA[KS]IA([0-9A-Z]{16})(?![0-9A-Z])", str)],
    _KEY_PREFIXES: [
        (
            "secret",
            rf"\b(?:{'|'.join(_KEY_PREFIXES)})([\w.-]{{19,}}\w)",
            _validate_secret,
        )
    ],
    ("eyJ",): [("secret", r"(?<![\w-])eyJ([\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})", str)],
    ("PRIVATE KEY",): [
        ("secret", r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w+/=\s]*[\w=])", str)
    ],
    tuple("0123456789"): [
        (
            "iban",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
            _normalize_iban,
        ),
        (
            "card",
            rf"{_ALONE}[2-6](?:[0-9]{{12,18}}|[0-9]{{3}}(?:[ -][0-9]{{4}}){{3}}){_DONE}",
            _normalize_card,
        ),
        (
            "card",
            rf"{_ALONE}3[0-9]{{3}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}{_DONE}",
            _normalize_card,
        ),
        (
            "ssn",
            rf"{_ALONE}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_DONE}",
            alphanumerics,
        ),
        (
            "ipv4",
            r"(?<!\w)(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
            _normalize_ip_address,
        ),
        (
            "phone",
            rf"{_ALONE}{_AREA_CODE}[0-9]{{3}}[.-][0-9]{{4}}(?![0-9])",
            _normalize_phone,
        ),
        (
            "phone",
            rf"{_ALONE}(?:\+[1-9]|8 ?\()(?:[ .()-]{{0,2}}[0-9]){{8,13}}{_DONE}",
            _normalize_phone,
        ),
        (
            "birth_date",
            rf"(?i)\b(?:{_BIRTH_DATE_KEYWORDS}):? ({_DATE_PATTERN}){_DONE}",
            _normalize_date,
        ),
        (
            "street",
            rf"{_ALONE}[1-9][0-9]{{0,4}},? (?:(?:{_PROPER_NOUN} ){{1,3}}(?:{_STREET_TYPES_AFTER})|{_PREFIXED_STREET})\b",
            str,
        ),
        (
            "street",
            rf"\b(?:{_COMPOUND_STREET}|{_PREFIXED_STREET},?(?: д\.)?) [1-9][0-9]{{0,2}}(?![0-9])",
            str,
        ),
    ],
}

_CAPITALIZED = re.compile(
    rf"[{_UPPERCASE}](?<!\w.)(?:['’c][{_UPPERCASE}])?[{_LOWERCASE}]{{1,30}}+(?!\w)"
)
_BEFORE_CAPITAL = re.compile(
    rf"[{_UPPERCASE}](?<!\w.)[{_LOWERCASE}]++(?=\.? [{_UPPERCASE}]|-[{_UPPERCASE}])"
)
_NEXT_NAME_PART = re.compile(rf"(?: [{_UPPERCASE}]\.)?[ -]({_CAPITALIZED.pattern})")
_CAPITALIZED_OR_UPPER = re.compile(
    rf"{_CAPITALIZED.pattern}|\b[{_UPPERCASE}]{{2,31}}\b"
)
_INTRODUCTION = re.compile(rf"(?i)\b(?:{'|'.join(INTRODUCTIONS)})(?= )")
MAX_NAME_PARTS = 4


def find_mentions(text: str | None) -> list[Mention]:
    """Return mentions sorted by start offset, keeping the earlier one when two overlap."""
    if not text:
        return []
    mentions: list[Mention] = []
    for mention in sorted(
        [*_find_pattern_mentions(text), *_names(text)],
        key=lambda candidate: candidate.start,
    ):
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for substrings, detectors in DETECTORS.items():
        if any(substring in text for substring in substrings):
            for kind, pattern, normalize in detectors:
                for match in re.finditer(pattern, text):
                    if value := normalize(match[match.re.groups]):
                        yield Mention(*match.span(match.re.groups), kind, value)


def _names(text: str) -> Iterator[Mention]:
    """Detect full, titled and introduced names, then yield each occurrence of a part, e.g. "SMITH" for "Anna Smith"."""
    styles: dict[str, str] = {}
    for prefix_match in _BEFORE_CAPITAL.finditer(text):
        word = prefix_match[0].lower()
        if word in TITLES:
            parts = _extract_name_parts(
                text, prefix_match.end() + text.startswith(".", prefix_match.end())
            )
            styles = _infer_name_styles(parts, TITLES[word]) | styles
        elif word in GIVEN_NAMES and (
            parts := _extract_name_parts(text, prefix_match.end())
        ):
            styles = _infer_name_styles([word, *parts], GIVEN_NAMES[word]) | styles
    # Skip the first letter so the prefilter also matches phrases capitalized at the start of a sentence.
    if any(phrase[1:] in text for phrase in INTRODUCTIONS):
        for prefix_match in _INTRODUCTION.finditer(text):
            styles = (
                _infer_name_styles(_extract_name_parts(text, prefix_match.end()), None)
                | styles
            )
    for match in _CAPITALIZED_OR_UPPER.finditer(text) if styles else ():
        if style := styles.get(match[0].lower()):
            yield Mention(*match.span(), "name", match[0].lower(), style)


def _extract_name_parts(text: str, position: int) -> list[str]:
    parts = []
    while len(parts) < MAX_NAME_PARTS and (
        match := _NEXT_NAME_PART.match(text, position)
    ):
        if match[1].lower() in TITLES:
            break
        parts.append(match[1].lower())
        position = match.end()
    return parts


def _infer_name_styles(parts: list[str], gender: str | None) -> dict[str, str]:
    given_name_styles = {
        part: GIVEN_NAMES.get(part) or gender or infer_surname_style(part)
        for part in parts[:-1]
    }
    return given_name_styles | {
        part: GIVEN_NAMES.get(part) or infer_surname_style(part) for part in parts[-1:]
    }


pickle_module_by_value(__name__)
