"""Plain DuckDB statements of what the jobs compute, written for clarity and not for scale.

Each `.sql` file lies beside the code it describes and is named for its result. A first line `-- uses: a, b` makes the
results of other files available under their names. The input tables must be there as views.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_sql_files() -> dict[str, Path]:
    """Return the `.sql` files by the name of their result."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_sql_statement(name: str) -> str:
    """Return one self-contained statement for the result `name`."""
    files = find_sql_files()
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        text = files[part].read_text(encoding="utf-8")
        if text.startswith(_USES_DIRECTIVE):
            header, text = text.split("\n", 1)
            for used in header.removeprefix(_USES_DIRECTIVE).split(","):
                add(used.strip())
        parts.setdefault(part, text)

    add(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
