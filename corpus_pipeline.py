"""Build packed training sequences from raw documents: filter, deduplicate, replace PII, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes all of `docs`. Every stage except the last preserves its input
columns. See the operators' docstrings for null and duplicate handling. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT

This writes each stage's result to a subdirectory of OUTPUT. A rerun resumes after the last completed stage.
"""

import sys
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardwatch.llm import queries
from cardwatch.llm.mixing import plan_mix
from cardwatch.llm.packing import pack_pieces, choose_num_shards
from cardwatch.llm.pii import replace_personal_data
from cardwatch.llm.quality import clean_documents
from cardwatch.llm.simhash import drop_near_duplicates
from cardwatch.session import get_default_session
from cardwatch.storage.files import Folder
from cardwatch.storage.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that are too short, repetitive or lost too much text."""
    return _recompute_n_chars(clean_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def insert_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates. No documents are dropped."""
    return _recompute_n_chars(
        replace_personal_data(docs, queries.get_surrogate_key(spark), ranges=None)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources by weight. A document sampled several times gets one row per sample, all with the same ID."""
    return _recompute_n_chars(plan_mix(docs, queries.default_mix_config()).apply(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs and position. Use `packing.assemble_sequences` to build sequences."""
    return pack_pieces(
        queries.build_default_pieces(docs),
        queries.SEQUENCE_TOKENS,
        choose_num_shards(docs),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_surrogates", insert_surrogates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each result in `output` under its stage name and skip completed stages.

    Each result is written to a hidden staging directory and renamed once complete, so an interruption loses at most
    one stage. Nothing is overwritten or deleted: use a new output directory for different documents or settings.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not Folder(spark, output).contains(name):
            staging_path = f"{output}/_draft-{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            Folder(spark, f"{output}/{name}").move_from(staging_path)
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run_resumably(get_default_session(), tables, output)
