"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, regexp_extract, size

from cardwatch.llm import packing, urls
from cardwatch.llm.embeddings import find_near_duplicate_vectors
from cardwatch.llm.licenses import scan_licenses, summarize_licenses
from cardwatch.llm.mixing import MixConfig, plan_mix
from cardwatch.llm.pii import replace_personal_data
from cardwatch.llm.quality import evaluate_documents
from cardwatch.llm.simhash import find_near_duplicate_texts
from cardwatch.llm.token_counts import count_tokens

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 4096
URL_LIST = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)
SURROGATE_KEY_SETTING = "spark.cardwatch.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key. The default is public, leaving surrogates open to dictionary attacks."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "not a secret").encode()


def default_mix_config() -> MixConfig:
    """Return a config that assigns repeating weights 1, 2, 3 to sources ordered by name, nulls last."""
    return MixConfig(
        weight=expr("(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1")
    )


def build_default_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents for packing, and add each piece's checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID, by_word=True
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_pieces(
        build_default_pieces(docs).drop("ids"),
        SEQUENCE_TOKENS,
        packing.choose_num_shards(docs),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return summarize_licenses(scan_licenses(read_table(spark, data_dir, "documents")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Pages are joined to document labels on the `doc_id` at the end of the URL path. Pages of toxic or low-quality
    documents become block examples, and pages of documents labeled as neither become allow examples.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = regexp_extract(
        "url", r"://[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|$)", 1
    ).try_cast("long")
    doc_labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id",
        f"CASE toxic = 1 OR quality = 0 WHEN true THEN '{urls.BLOCK}' WHEN false THEN '{urls.ALLOW}' END",
    )
    page_labels = pages.select("page_id", doc_id.alias("doc_id")).join(
        doc_labels.toDF("doc_id", "verdict"), "doc_id"
    )
    return urls.classify_urls(pages, urls.create_url_list(spark, URL_LIST), page_labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on its text metrics and the content left after removing its source's boilerplate."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_MODEL)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose fingerprints over three-word shingles differ in at most two bits."""
    groups = find_near_duplicate_texts(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rewritten = replace_personal_data(docs, get_surrogate_key(spark))
    return rewritten.withColumn("n_replacements", size("replacements").cast("long"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default data mix selects from each document."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), default_mix_config()
    ).taken()
