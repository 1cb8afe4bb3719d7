"""Document quality filtering based on text metrics and per-host boilerplate removal.

Navigation, cookie banners and footers repeat across a host's pages and add no content. This module uses only built-in
Spark expressions. Boilerplate detection shuffles hashes, never the lines themselves.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardwatch.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    pack_other_columns,
    unpack_other_columns,
    split_words,
)
from cardwatch.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
SKETCH_HASHES = 64
PROBED_HASHES = 4


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the name of the host column.

    A text fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent` of them
    are in repeated n-grams of `window` words.

    A line is boilerplate if it appears in more than `line_ceiling` of a host's texts, regardless of host size. Up to
    that count, it must appear in more than `max_line_documents` texts and in more than `max_line_share` of the host's
    distinct texts. Texts whose word bigrams have a Jaccard similarity of at least `near_copy_similarity` count once.

    A text with lines removed is marked `depleted` if fewer than `min_letters_left`, or less than `min_share_left`, of
    its letters remain.
    """

    host: str = "source"
    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_letters_left: int = 40
    min_share_left: float = 0.2
    line_ceiling: int = 10
    near_copy_similarity: float = 0.7


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, text metrics, boilerplate statistics and `kept` flag.

    Null texts are treated as empty and fail. Null hosts are grouped together. Exact and near duplicates count as one
    text, so a page's own copies do not make it boilerplate. Duplicate rows get the same result. Other columns are
    ignored.
    """
    metrics = compute_text_metrics(null_to_empty("text"), rules.window)
    doc_metrics = docs.select("doc_id", _row_key(rules), inline(array(metrics)))
    evaluated = _with_boilerplate_stats(
        doc_metrics.withColumn("base_failed", _fails_quality_rules(struct("*"), rules)),
        docs,
        rules,
    )
    return evaluated.selectExpr(
        "* EXCEPT (removed_letters, removed_lines, depleted)",
        "NOT base_failed AND NOT depleted AS kept",
        "removed_letters",
        "bigint(size(removed_lines)) AS removed_lines",
        "depleted",
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all columns kept and boilerplate removed from `text`."""
    valid_docs = docs.filter(
        ~let(
            compute_text_metrics(null_to_empty("text"), rules.window),
            lambda metrics: _fails_quality_rules(metrics, rules),
        )
    )
    rows = _with_boilerplate_stats(
        valid_docs.select(_row_key(rules), "text", pack_other_columns(docs)),
        docs,
        rules,
    ).filter("NOT depleted")
    remaining_lines = let(
        split("text", "\n"), lambda lines: _drop_positions(lines, col("removed_lines"))
    )
    cleaned_text = when(
        size("removed_lines") > 0, array_join(remaining_lines, "\n")
    ).otherwise(col("text"))
    return rows.withColumn("text", cleaned_text).select(
        unpack_other_columns(docs.columns)
    )


def compute_text_metrics(text: Column, ngram_size: int) -> Column:
    """Return a struct of counts: words, word characters, symbols, duplicate lines and words in repeated n-grams."""

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeated_ngrams(words, ngram_size),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(split_words(text), build_metrics)


def compute_boilerplate_stats(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `letters`, `removed_letters` and `removed_lines` for each `row_key` that contains boilerplate.

    Lines are normalized to lowercase letters, so dates and page numbers do not affect matching. Lines without letters
    are never removed. Counts are aggregated by line and text first to avoid skew from very frequent lines.
    """
    text = null_to_empty("text")
    normalized_text = regexp_replace(replace(lower(text), lit(" ")), r"[^\p{L}\n]+", "")
    digests = transform(
        split(normalized_text, "\n"),
        lambda line: struct(xxhash64(line).alias("line"), length(line).alias("size")),
    )
    texts = materialize(
        docs.select(
            _row_key(rules),
            xxhash64(rules.host),
            xxhash64(text),
            digests,
            _minhash_sketch(text),
        ).toDF("row_key", "host", "content", "lines", "sketch")
    )
    lines = texts.selectExpr(
        "*", "aggregate(lines.size, 0L, (total, size) -> total + size) AS letters"
    )
    lines = lines.selectExpr(
        "row_key", "host", "content", "letters", "posexplode(lines) AS (number, digest)"
    )
    lines = lines.select("*", "digest.*").filter("size > 0")

    # Materialize so Spark broadcasts this table only if it is small, and otherwise splits skewed join partitions.
    boilerplate_lines = materialize(_find_boilerplate_lines(texts, lines, rules))
    removed = lines.join(boilerplate_lines, ["host", "line"], "left_semi").groupBy(
        "row_key", "letters"
    )
    return removed.agg(
        collect_set(struct("number", "size")).alias("removed")
    ).selectExpr(
        "row_key",
        "letters",
        "aggregate(removed.size, 0L, (total, size) -> total + size) AS removed_letters",
        "removed.number AS removed_lines",
    )


def _find_boilerplate_lines(
    texts: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return boilerplate (`host`, `line`) pairs. Only texts with frequent lines are checked for near duplicates."""
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("content").alias("documents")
    )
    frequent_lines = materialize(
        line_counts.filter(
            col("documents") > min(rules.max_line_documents, rules.line_ceiling)
        )
    )
    occurrences = materialize(
        lines.join(frequent_lines, ["host", "line"], "left_semi").select(
            "host", "line", "content"
        )
    )
    candidate_texts = texts.select("host", "content", "sketch").join(
        occurrences, ["host", "content"], "left_semi"
    )
    canonical_texts = _find_canonical_texts(
        materialize(candidate_texts.dropDuplicates(["host", "content"])),
        rules.near_copy_similarity,
    )
    deduped_counts = occurrences.join(
        canonical_texts, ["host", "content"], "left"
    ).groupBy("host", "line")
    deduped_counts = deduped_counts.agg(
        count_distinct(coalesce("original", "content")).alias("documents")
    )

    host_counts = materialize(
        texts.groupBy("host").agg(count_distinct("content").alias("host_documents"))
    )
    scaled_threshold = greatest(
        lit(rules.max_line_documents), rules.max_line_share * col("host_documents")
    )
    threshold = least(scaled_threshold, lit(rules.line_ceiling))
    return (
        deduped_counts.join(host_counts, "host")
        .filter(col("documents") > threshold)
        .select("host", "line")
    )


def _minhash_sketch(text: Column) -> Column:
    """Return a bottom-k MinHash sketch of the text's word bigrams. As in line matching, only letters are used."""
    words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
    bigram_hashes = let(
        words,
        lambda tokens: transform(
            tokens, lambda word, index: F.hash(word, get(tokens, index + 1))
        ),
    )
    return F.slice(sort_array(array_distinct(bigram_hashes)), 1, SKETCH_HASHES)


def _find_canonical_texts(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Map each near-duplicate (`host`, `content`) to its `original`, a similar text with a smaller content hash.

    A text is compared with only the minimum `content` for each of its probe hashes, so cost stays linear in group size.
    The smallest hashes in the union of two sketches are a random sample of their bigrams, which is used to estimate
    Jaccard similarity.
    """
    probes = texts.select(
        "host", "content", explode(F.slice("sketch", 1, PROBED_HASHES)).alias("probe")
    )
    buckets = probes.groupBy("host", "probe").agg(
        F.min("content").alias("original"), count("*").alias("holders")
    )
    collisions = probes.join(
        materialize(buckets.filter("holders > 1")), ["host", "probe"]
    ).filter("original < content")
    candidate_pairs = materialize(
        collisions.select("host", "content", "original").distinct()
    )
    original_sketches = texts.selectExpr(
        "host", "content AS original", "sketch AS other"
    )
    sketch_pairs = candidate_pairs.join(original_sketches, ["host", "original"]).join(
        texts, ["host", "content"]
    )
    union_sketch = F.slice(sort_array(array_union("sketch", "other")), 1, SKETCH_HASHES)
    shared_hashes = array_intersect(union_sketch, array_intersect("sketch", "other"))
    near_duplicates = sketch_pairs.filter(
        size(shared_hashes) >= min_similarity * size(union_sketch)
    )
    return near_duplicates.groupBy("host", "content").agg(
        F.min("original").alias("original")
    )


def _row_key(rules: QualityRules) -> Column:
    return xxhash64("doc_id", rules.host, null_to_empty("text")).alias("row_key")


def _with_boilerplate_stats(
    rows: DataFrame, docs: DataFrame, rules: QualityRules
) -> DataFrame:
    remaining_letters = col("letters") - col("removed_letters")
    is_depleted = (remaining_letters < rules.min_letters_left) | (
        remaining_letters < rules.min_share_left * col("letters")
    )
    defaults = {
        "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        "removed_letters": coalesce("removed_letters", lit(0)),
        "depleted": coalesce(is_depleted, lit(False)),
    }
    joined = rows.join(compute_boilerplate_stats(docs, rules), "row_key", "left")
    return joined.withColumns(defaults).drop("row_key", "letters")


def _fails_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    num_words = metrics["n_words"]
    return (num_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * num_words
    )


def _drop_positions(items: Column, positions: Column) -> Column:
    return transform(
        array_except(sequence(lit(0), size(items) - 1), positions),
        lambda index: items[index],
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count words covered by repeated n-grams, found by sorting. Most texts have distinct hashes and skip the sort."""
    starts = sequence(lit(1), size(words) - ngram_size + 1)
    ngram_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, ngram_size))
        ),
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("at"),
        ),
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        return sort_array(F.filter(sorted_ngrams, is_repeated)["at"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, index: least(
                start - get(sorted_starts, index - 1), lit(ngram_size)
            ),
        )
        return aggregate(increments, lit(0), lambda total, increment: total + increment)

    exact_count = let(
        let(sort_array(ngrams), find_repeated_starts), count_covered_words
    )
    return (
        when(size(words) <= ngram_size, 0)
        .when(let(ngram_hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
