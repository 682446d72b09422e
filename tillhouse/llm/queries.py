"""Predefined queries that run each operator on a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) for a subset of the documents, and `benchmark` (item_id, text).
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.jaccard_join import find_near_duplicate_groups
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import drop_frequent_lines
from tillhouse.llm.line_quality import LineQualityModel
from tillhouse.llm.pseudonyms import pseudonymise
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.substring_dedup import remove_repeated_substrings
from tillhouse.llm.toxicity import ToxicityModel

log = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.3
# Spark redacts a config value from logs when its key contains "secret".
SECRET_CONFIG_KEY = "spark.tillhouse.pseudonyms.secret"
DEMO_SECRET = "for trials only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _fold_predicate(fold: int, n_folds: int) -> str:
    return f"crc32(string(doc_id)) % {n_folds} = {fold}"


def _with_decision(scored: DataFrame, held_out: str, *extra_cols: str) -> DataFrame:
    prediction = f"int(score >= {DECISION_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", prediction, *extra_cols
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(_texts(spark, folder))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise PII in each document, using the secret configured in `SECRET_CONFIG_KEY`."""
    key = spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    if key == DEMO_SECRET:
        log.warning(
            "%s is not set: anyone can reverse these pseudonyms", SECRET_CONFIG_KEY
        )
    return pseudonymise(_texts(spark, folder), key.encode())


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in at least ten documents and return per-document statistics."""
    return drop_frequent_lines(_texts(spark, folder), min_documents=10).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop substrings of 50+ bytes seen in earlier documents and return per-document statistics."""
    return remove_repeated_substrings(_texts(spark, folder), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the documents from training."""
    docs = _texts(spark, folder)
    held_out = _fold_predicate(2, 4)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(f"NOT {held_out}")
    )
    return _with_decision(docs.withColumn("score", model.score("text")), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document and line quality, holding out 20% of the documents from training."""
    docs = _texts(spark, folder)
    held_out = _fold_predicate(0, 5)
    model = LineQualityModel.fit(
        docs, read_table(spark, folder, "labels").filter(f"NOT {held_out}")
    )
    scored = docs.withColumn("verdict", model.judge("text")).select(
        "doc_id", "verdict.*"
    )
    return _with_decision(scored, held_out, "line_scores")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the count-based rules and its language's perplexity band."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        _texts(spark, folder), shingle_words=4, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect contamination by finding the benchmark items that each document contains."""
    items = read_table(spark, folder, "benchmark")
    return mark_contaminated(_texts(spark, folder), items).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(RANK_FILE)
    return bpe.encode(
        _texts(spark, folder), vocabulary, packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


QUERIES = {
    query.__name__: query
    for query in (
        license_matches,
        pseudonymised_texts,
        boilerplate_removal,
        repeated_passage_removal,
        toxicity_scores,
        benchmark_leaks,
        quality_scores,
        quality_verdicts,
        near_duplicates,
        token_round_trip,
    )
}
