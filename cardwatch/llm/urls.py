"""URL filtering with an allow/block list of hosts and paths, falling back to association rules learned from labels.

FP-growth finds sets of URL tokens that frequently occur with one verdict. Those with enough support and confidence,
and no equally confident simpler form, become rules (Liu et al., "Integrating Classification and Association Rule
Mining", 1998). When URLs are too long to enumerate all frequent itemsets, a pruned level-wise search finds the same
rules. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
)

from cardwatch.llm.columns import lower_ascii, null_to_empty
from cardwatch.operators.grouping import union_all
from cardwatch.session import get_parallelism
from cardwatch.storage.scratch import materialize, materialize_and_count

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must hold for at least a `min_support` fraction and `min_examples` of the labelled URLs, and be correct for
    at least `min_confidence` of those it matches. FP-growth enumerates every subset of a frequent itemset, so
    level-wise mining is used instead if any URL has more than `max_tokens` frequent tokens. Both yield the same rules.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.9
    max_tokens: int = 12


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `host`, `path` and distinct `tokens` (empty if `url` is null or lacks `://`).

    Tokens are the top-level domain and the runs of letters in the rest of the host, in the path and in the query.
    """
    host, path, query = (
        regexp_extract(null_to_empty("url"), URL_PATTERN, group) for group in (1, 2, 3)
    )
    parts = pages.select(
        "page_id",
        lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    fields = {
        "tld": substring_index("host", ".", -1),
        "host": expr(
            "left(host, length(host) - length(substring_index(host, '.', -1)))"
        ),
        "path": col("path"),
        "query": col("query"),
    }
    tokens = concat(
        *(_extract_tagged_tokens(tag, field) for tag, field in fields.items())
    )
    return parts.select(
        "page_id", "host", "path", array_distinct(tokens).alias("tokens")
    )


def _extract_tagged_tokens(tag: str, field: Column) -> Column:
    words = regexp_extract_all(lower(field), lit(r"\p{L}+"), 0)
    return transform(words, lambda word: concat(lit(f"{tag}:"), word))


def create_url_list(
    spark: SparkSession, entries: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create an allow/block list DataFrame from a small number of (verdict, host, path) entries."""
    rows = array(*(struct(*map(lit, entry)) for entry in entries))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def match_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return the `page_id`, `rule` and `verdict` of each parsed URL that matches a list entry.

    An entry matches its host and all subdomains by path prefix. The longest match wins, and ties go to `block`.
    """
    max_depth = url_list.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1)"
    ).first()[0]
    domains = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    entries = url_list.selectExpr(
        "host AS domain", "path AS prefix", "concat(host, path) AS rule", "verdict"
    )
    domain_matches = urls.selectExpr(
        "page_id", "path", f"explode({domains}) AS domain"
    ).join(entries, "domain")
    best_matches = domain_matches.filter("startswith(path, prefix)").groupBy("page_id")
    best_matches = best_matches.agg(
        expr("max(struct(length(rule), verdict, rule)) AS best")
    )
    return best_matches.select("page_id", "best.rule", "best.verdict")


def mine_rules(
    examples: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `anchor`, `confidence`, `support`) from all rows of `tokens` and `verdict`.

    Rows whose verdict is neither allow nor block are ignored. The `anchor` is a rule's least frequent token.
    """
    labelled = examples.filter(col("verdict").isin(ALLOW, BLOCK)).selectExpr(
        "tokens", "verdict AS label"
    )
    labelled, total = materialize_and_count(
        labelled.withColumn("id", monotonically_increasing_id())
    )
    min_count = max(config.min_examples, ceil(config.min_support * total))
    token_counts = (
        labelled.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    frequent_tokens = materialize(token_counts.filter(col("urls") >= min_count))

    candidates = _mine_association_rules(
        labelled, frequent_tokens, min_count, config
    ).select("*", explode("tokens").alias("token"))
    anchored_rules = candidates.join(frequent_tokens, "token").groupBy(
        "tokens", "verdict"
    )
    anchored_rules = materialize(
        anchored_rules.agg(expr("min(struct(urls, token)).token AS anchor"))
    )
    agg_exprs = (
        expr("avg(int(label = verdict)) AS confidence"),
        expr("count_if(label = verdict) AS support"),
    )
    scored_rules = (
        _match_rules(labelled, anchored_rules)
        .groupBy(anchored_rules.columns)
        .agg(*agg_exprs)
    )
    strong_rules = scored_rules.filter(
        (col("confidence") >= config.min_confidence) & (col("support") >= min_count)
    )
    return materialize(strong_rules)


def _mine_association_rules(
    labelled: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    config: RuleMiningConfig,
) -> DataFrame:
    """Mine baskets of each URL's label and frequent tokens, and return the non-redundant rules that predict a label."""
    url_tokens = labelled.select("id", "label", explode("tokens").alias("token")).join(
        frequent_tokens, "token"
    )
    baskets = (
        url_tokens.groupBy("id", "label")
        .agg(expr("array_sort(collect_set(token)) AS held"))
        .drop("id")
    )
    baskets, oversized_count = materialize_and_count(
        baskets, f"size(held) > {config.max_tokens}"
    )
    if oversized_count:
        rules = _mine_levelwise(baskets, min_count, config.min_confidence)
    else:
        rules = _mine_with_fp_growth(
            baskets,
            min(1.0, (min_count - 0.5) / max(baskets.count(), 1)),
            config.min_confidence,
        )
    return _prune_redundant_rules(materialize(rules))


def _mine_with_fp_growth(
    baskets: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    fp_growth = FPGrowth(
        minSupport=min_support,
        minConfidence=min_confidence,
        numPartitions=get_parallelism(baskets.sparkSession),
    )
    rules = fp_growth.fit(
        baskets.selectExpr("array_append(held, label) AS items")
    ).associationRules
    rules = rules.selectExpr(
        "array_sort(antecedent) AS tokens", "consequent[0] AS verdict", "confidence"
    )
    return rules.filter(col("verdict").isin(ALLOW, BLOCK))


def _mine_levelwise(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Extend itemsets by one token per pass until none remain that could be part of a non-redundant rule.

    Such a rule never contains an itemset whose support is unchanged by removing a token, nor extends one whose URLs
    all share a label. This avoids enumerating the subsets of a long URL template. A branch pairs an itemset (`prefix`)
    with its candidate extension tokens (`later`), and counts the URLs that share both.
    """
    totals = (F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked"))
    is_mixed = "blocked > 0 AND blocked < urls"
    branches = baskets.selectExpr(
        "slice(held, 1, 0) AS prefix",
        "held AS later",
        "1L AS urls",
        f"bigint(label = '{BLOCK}') AS blocked",
    )
    levels = []
    while True:
        branches = branches.groupBy("prefix", "later").agg(*totals)
        branches = materialize(
            branches.withColumn("branch", monotonically_increasing_id())
        )
        candidates = branches.selectExpr(
            "branch", "prefix", "urls", "blocked", "explode(later) AS token"
        )
        candidates = candidates.withColumn(
            "tokens", expr("array_append(prefix, token)")
        )
        itemsets = (
            candidates.groupBy("tokens")
            .agg(*totals)
            .filter(f"greatest(blocked, urls - blocked) >= {min_count}")
        )
        if levels:
            itemsets = _filter_generator_itemsets(itemsets, levels[-1].filter(is_mixed))
        itemsets, mixed_count = materialize_and_count(itemsets, is_mixed)
        levels.append(itemsets)
        if not mixed_count:
            break
        frontier = candidates.join(
            itemsets.filter(is_mixed), "tokens", "left_semi"
        ).groupBy("branch", "prefix", "urls", "blocked")
        frontier = frontier.agg(expr("array_sort(collect_list(token)) AS held"))
        branches = frontier.selectExpr(
            "*", "posexplode(slice(held, 1, size(held) - 1)) AS (place, token)"
        ).selectExpr(
            "array_append(prefix, token) AS prefix",
            "slice(held, place + 2, size(held)) AS later",
            "urls",
            "blocked",
        )
    unpivot_expr = (
        f"stack(2, '{BLOCK}', blocked, '{ALLOW}', urls - blocked) AS (verdict, support)"
    )
    rules = (
        union_all(levels)
        .selectExpr("tokens", "urls", unpivot_expr)
        .filter(col("support") >= min_count)
    )
    rules = rules.selectExpr("tokens", "verdict", "support / urls AS confidence")
    return rules.filter(col("confidence") >= min_confidence)


def _filter_generator_itemsets(itemsets: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Keep itemsets whose immediate subsets all appear in `prev_level` with strictly higher support."""
    subsets = itemsets.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS rest"
    )
    matches = subsets.join(
        prev_level.selectExpr("tokens AS rest", "urls AS rest_urls"), "rest"
    ).filter("rest_urls > urls")
    return (
        matches.groupBy(itemsets.columns)
        .count()
        .filter("count = size(tokens)")
        .drop("count")
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if removing one of its tokens gives a rule with equal or higher confidence."""
    subsets = rules.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS rest"
    )
    simpler_rules = rules.selectExpr(
        "tokens AS rest", "verdict", "confidence AS simpler_confidence"
    )
    redundant_rules = subsets.join(simpler_rules, ["rest", "verdict"]).filter(
        "simpler_confidence >= confidence"
    )
    return rules.join(
        redundant_rules.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to their matching rules, using the rules as an inverted index keyed by anchor token."""
    probes = urls.withColumnRenamed("tokens", "held").withColumn(
        "anchor", explode("held")
    )
    return probes.join(rules, "anchor").filter("size(array_except(tokens, held)) = 0")


def apply_learned_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `page_id` and best rule of each parsed URL with a match, ranking by confidence, then support."""
    grouped = _match_rules(urls, rules).groupBy("page_id")
    return grouped.agg(
        expr("max(struct(confidence, support, verdict, tokens)) AS best")
    ).select("page_id", "best.*")


def classify_urls(
    pages: DataFrame,
    url_list: DataFrame,
    labels: DataFrame,
    config: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Return each row's `host`, `path` and `verdict`, with the deciding list `rule` or `learnt_rule` and `confidence`.

    Rules are learned from the list's verdicts and, for unlisted pages, from `labels` (`page_id`, `verdict`). URLs that
    match neither the list nor a rule are allowed, as are null or malformed ones. Rows that share a `page_id` get the
    same verdict, and rows with a null `page_id` are allowed. Other columns are ignored.
    """
    urls = materialize(parse_urls(pages))
    with_verdicts = urls.join(match_url_list(urls, url_list), "page_id", "left")
    with_labels = with_verdicts.join(
        labels.selectExpr("page_id", "verdict AS label"), "page_id", "left"
    )
    rules = mine_rules(
        with_labels.selectExpr("tokens", "coalesce(verdict, label) AS verdict"), config
    )
    predictions = apply_learned_rules(urls, rules).selectExpr(
        "page_id", "struct(verdict, tokens, confidence) AS learnt"
    )
    classified = with_verdicts.join(predictions, "page_id", "left").withColumn(
        "learnt", expr("IF(rule IS NULL, learnt, NULL)")
    )
    return classified.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, learnt.verdict, '{ALLOW}') AS verdict",
        "array_join(learnt.tokens, ' ') AS learnt_rule",
        "learnt.confidence",
    )
