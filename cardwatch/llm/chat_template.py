"""Chat template that renders each turn as `<|role|>`, a newline, the text, `</s>` and a newline.

To prevent turn injection, the first character of every control string in the text is escaped as a character reference.
The `&` of anything that already resembles a reference is also escaped, so rendering and parsing round-trip exactly.
"""

import re
from collections.abc import Iterator

from cardwatch.session import pickle_module_by_value

END_OF_TURN = "</s>\n"
# This template's delimiters, plus the special tokens of common chat models.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "<unk>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_UNSAFE_IN_TEXT = re.compile(
    "|".join(
        f"{re.escape(token[0])}(?={re.escape(token[1:])})"
        for token in (*CONTROL_STRINGS, "&#")
    )
)
_UNSAFE_IN_ROLE = re.compile(r"\W")
_CHAR_REFERENCE_PATTERN = re.compile("&#([0-9]+);")
_TURN_PATTERN = re.compile(r"<\|([^|]*)\|>\n(.*?)" + END_OF_TURN, re.DOTALL)


def header(role: str) -> str:
    """Return the role header that precedes a turn's text."""
    return f"<|{_UNSAFE_IN_ROLE.sub(_to_char_reference, role)}|>\n"


def render_turn(role: str, text: str) -> str:
    """Render one turn as model input, escaping control strings."""
    return header(role) + _UNSAFE_IN_TEXT.sub(_to_char_reference, text) + END_OF_TURN


def unescape(text: str) -> str:
    """Decode character references to restore the original text."""
    return _CHAR_REFERENCE_PATTERN.sub(lambda found: chr(int(found[1])), text)


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Parse rendered turns into unescaped (role, text) pairs."""
    return (
        (unescape(found[1]), unescape(found[2]))
        for found in _TURN_PATTERN.finditer(rendered)
    )


def _to_char_reference(found: re.Match) -> str:
    return f"&#{ord(found[0])};"


pickle_module_by_value(__name__)
