"""Replace PII and secrets with surrogates that are consistent across the corpus.

Surrogates are realistic and preserve referential integrity: the mapping is one-to-one, and no surrogate collides with
a real value detected anywhere in the corpus. Intermediate tables contain raw PII. They are written to the scratch
directory and deleted when the application exits.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from cardwatch.llm.columns import pack_other_columns, unpack_other_columns
from cardwatch.llm.pii_detection import find_mentions
from cardwatch.llm.surrogates import generate_candidate, format_surrogate
from cardwatch.llm.workers import make_scalar_udf
from cardwatch.operators.grouping import union_all
from cardwatch.session import pickle_module_by_value
from cardwatch.storage.scratch import materialize, materialize_and_count

MENTIONS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, value: string, style: string>>"
)
REPLACEMENTS_SCHEMA = "array<struct<start: long, end: long, kind: string>>"


def replace_personal_data(
    docs: DataFrame, key: bytes, ranges: str | None = "replacements"
) -> DataFrame:
    """Replace PII in `text` with surrogates, preserving all rows and columns.

    If set, `ranges` names an output column with the surrogates' spans, overwriting any input column of that name.
    Texts without PII, including null and empty ones, pass through unchanged and are never shuffled. Rows are rewritten
    individually, so ids may be null or duplicated.
    """
    output_columns = [name for name in docs.columns if name != ranges]
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for the filters below.
    detect_udf = make_scalar_udf(find_mentions, MENTIONS_SCHEMA).asNondeterministic()
    scanned = docs.select(
        "text", pack_other_columns(docs), detect_udf("text").alias("mentions")
    )
    pii_docs = materialize(
        scanned.filter("size(mentions) > 0").withColumn(
            "row", monotonically_increasing_id()
        )
    )

    mentions = pii_docs.select("row", inline("mentions"))
    # Both join sides are materialized, so Spark can split partitions skewed by very frequent values.
    resolved = mentions.join(assign_surrogates(mentions, key), ["kind", "value"])
    edits = resolved.groupBy("row").agg(
        expr(
            "array_sort(collect_list(struct(start, end, kind, value, surrogate))) AS edits"
        )
    )
    rewrite_udf = make_scalar_udf(
        _apply_edits, f"struct<text: string, replacements: {REPLACEMENTS_SCHEMA}>"
    )
    rewritten = pii_docs.join(edits, "row").select(
        "others", rewrite_udf("text", "edits").alias("new")
    )
    unchanged = scanned.filter("size(mentions) = 0").select(
        "others", "text", array().cast(REPLACEMENTS_SCHEMA)
    )
    span_columns = [col("replacements").alias(ranges)] if ranges else []
    return (
        rewritten.select("others", "new.*")
        .union(unchanged)
        .select(*unpack_other_columns(output_columns), *span_columns)
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `surrogate` to each distinct (`kind`, `value`) pair.

    Each iteration generates a candidate for every pending value. A candidate is rejected if it collides with a real
    value, an assigned surrogate or a smaller value's candidate. The result therefore depends only on the key and the
    set of values.
    """
    candidate_udf = make_scalar_udf(
        lambda kind, value, style, attempt: generate_candidate(
            key, kind, value, style, attempt
        ),
        "string",
    )
    pending = materialize(
        mentions.groupBy("kind", "value").agg(F.min("style").alias("style"))
    )
    reserved = [pending.selectExpr("kind", "value AS surrogate")]
    assigned = []
    for attempt in count():
        candidates = pending.select(
            "kind",
            candidate_udf("kind", "value", "style", lit(attempt)).alias("surrogate"),
            "value",
        )
        by_surrogate = candidates.unionByName(
            union_all(reserved), allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        by_surrogate = by_surrogate.agg(
            F.min("value").alias("value"), expr("bool_or(value IS NULL) AS is_reserved")
        )
        assigned.append(
            materialize(by_surrogate.filter("NOT is_reserved").drop("is_reserved"))
        )
        reserved.append(assigned[-1].drop("value"))
        pending, num_pending = materialize_and_count(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if not num_pending:
            return union_all(assigned)


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts = []
    replacements = []
    input_offset = 0
    output_offset = 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        surrogate = format_surrogate(
            text[start:end], kind, edit["value"], edit["surrogate"]
        )
        parts += [text[input_offset:start], surrogate]
        output_offset += start - input_offset + len(surrogate)
        replacements.append((output_offset - len(surrogate), output_offset, kind))
        input_offset = end
    return "".join([*parts, text[input_offset:]]), replacements


pickle_module_by_value(__name__)
