"""Synthetic documents and DataFrame helpers for the corpus tests."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from cardwatch.schemas import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = """
    others place row row_key size words position offset shard epoch length start ids hash fingerprint component_id node
    mentions edits new depleted removed_lines letters host line tokens verdict rule part section copies n_words
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "Two Words",
    "É İ ß ΣΑΣ\u00a0no\u2003break\x85here e\u0301 \u0301x",
    "nul\x00byte \U0001f600 日本語のテキスト",
    "<s> x</s> <|endoftext|>a<|startoftext|> it's 1234 ▁marked▁",
    "a" * 5000,
    " " * 700 + "indented" + "-" * 900,
]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, DataType.fromDDL(schema), rows)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CLASHING_NAMES, "odd.`name"])
    )


def generate_text(seed: int, num_words: int, words_per_line: int = 15) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices("aeiostnrhl", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def label_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
