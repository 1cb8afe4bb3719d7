"""Deterministic, keyed generation of PII surrogates that preserve a value's type, script, gender and format."""

import hmac
import re
from datetime import date, timedelta
from ipaddress import ip_address
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits
from unicodedata import category
from unicodedata import name as unicode_name

from cardwatch.llm.person_names import FAMILY, get_lexicon
from cardwatch.llm.pii_detection import (
    STREET_WORD,
    infer_date_format,
    iban_remainder,
    luhn_remainder,
)
from cardwatch.session import pickle_module_by_value

HEX_DIGITS = "0123456789abcdef"
ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
# After this many consecutive collisions, treat the format's value space as saturated and widen it on each retry.
FORMAT_PRESERVING_ATTEMPTS = 4
NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
# Dates shift by up to a year. Once that range is saturated, it doubles on each retry, up to this many years.
MAX_SHIFT_YEARS = 800
_STREET_PART = re.compile(
    rf"{STREET_WORD}|(?P<number>[0-9]+)|(?P<name>[^\W\d]+?(?={STREET_WORD}|\b))"
)


def generate_candidate(
    key: bytes, kind: str, value: str, style: str, attempt: int
) -> str:
    """Generate the candidate surrogate for one attempt. Without the key, it reveals only the value's format."""
    rng = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    padding = "0" * max(0, attempt - FORMAT_PRESERVING_ATTEMPTS + 1)
    match kind:
        case "name":
            return _generate_name(rng, value, style, attempt)
        case "street":
            return _generate_street(rng, value, attempt)
        case "birth_date":
            max_shift_days = 365 * min(2 ** len(padding), MAX_SHIFT_YEARS)
            return (
                date.fromisoformat(value)
                + timedelta(rng.randint(-max_shift_days, max_shift_days))
            ).isoformat()
        case "email":
            prefix, _, tld = value.rpartition(".")
            return f"{_randomize_chars(rng, padding + prefix)}.{tld}"
        case "card":
            payload = value[0] + _randomize_chars(rng, value[1:-1] + padding)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            account = _randomize_chars(rng, value[4:] + padding)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "ssn":
            number = f"{rng.randint(1, 665):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
            return number + _randomize_chars(rng, padding)
        case "ipv4":
            return _generate_ipv4(rng, value, attempt)
        case "ipv6":
            return value[0] + _randomize_chars(rng, value[1:], HEX_DIGITS)
        case "mac":
            return _randomize_chars(rng, value, HEX_DIGITS)
    is_hex = not value.isdigit() and set(value) <= set(HEX_DIGITS)
    return _randomize_chars(rng, value + padding, HEX_DIGITS if is_hex else "")


def format_surrogate(mention: str, kind: str, value: str, surrogate: str) -> str:
    """Format a surrogate to match the separators, prefix and case of the original mention."""
    if kind in NUMERIC_KINDS:
        positions = [pos for pos, char in enumerate(mention) if char.isalnum()][
            -len(value) :
        ]
        replacements = dict(zip(positions, surrogate))
        return (
            "".join(replacements.get(pos, char) for pos, char in enumerate(mention))
            + surrogate[len(value) :]
        )
    if kind == "birth_date":
        return date.fromisoformat(surrogate).strftime(infer_date_format(mention))
    if kind == "name":
        surrogate = surrogate.capitalize()
    if kind == "ipv6" and len(mention) < len(value):
        surrogate = ip_address(surrogate).compressed
    return surrogate.upper() if mention.isupper() and kind != "secret" else surrogate


def _randomize_chars(rng: Random, text: str, alphabet: str = "") -> str:
    return "".join(
        rng.choice(alphabet if char in alphabet else _get_replacement_chars(char))
        for char in text
    )


def _get_replacement_chars(char: str) -> str:
    """Return characters of the same script, case and Unicode category. Punctuation is returned unchanged."""
    if not char.isalnum():
        return char
    if alphabet := next((alphabet for alphabet in ALPHABETS if char in alphabet), None):
        return alphabet
    block = map(chr, range(ord(char) & ~0xFF, (ord(char) | 0xFF) + 1))
    return "".join(
        candidate
        for candidate in block
        if _classify_char(candidate) == _classify_char(char)
    )


def _classify_char(char: str) -> tuple[str, str]:
    return category(char), unicode_name(char, "").partition(" ")[0]


def _generate_name(rng: Random, value: str, style: str, attempt: int) -> str:
    """Pick a common name on the first attempt. On retries, synthesize one, adding a syllable per collision."""
    lexicon = get_lexicon(value)
    if not attempt:
        return rng.choice(lexicon.names[style].split())
    stem = "".join(
        rng.choice(lexicon.consonants) + rng.choice(lexicon.vowels)
        for _ in range(attempt + 1)
    )
    ending = rng.choice(lexicon.endings[style].split())
    return (
        stem
        + (rng.choice(lexicon.consonants) if ending[0] in lexicon.vowels else "")
        + ending
    )


def _generate_street(rng: Random, value: str, attempt: int) -> str:
    """Generate a new street name and house number, preserving street type words."""

    def replace_part(part: re.Match) -> str:
        if number := part["number"]:
            return str(rng.randrange(10 ** (len(number) - 1), 10 ** len(number)))
        return (
            _generate_name(rng, part["name"], FAMILY, attempt).capitalize()
            if part["name"]
            else part[0]
        )

    return _STREET_PART.sub(replace_part, value)


def _generate_ipv4(rng: Random, value: str, attempt: int) -> str:
    """Generate an address below the multicast and reserved ranges, preserving octet lengths on early attempts."""
    octets = []
    for octet, max_value in zip(value.split("."), (223, 255, 255, 254)):
        low, high = (
            (10 ** (len(octet) - 1), 10 ** len(octet) - 1)
            if attempt < FORMAT_PRESERVING_ATTEMPTS
            else (1, 255)
        )
        octets.append(str(rng.randint(low, min(high, max_value))))
    return ".".join(octets)


pickle_module_by_value(__name__)
