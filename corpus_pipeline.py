"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenise raw documents.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage but the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.sql import quoted
from tillhouse.llm import bpe
from tillhouse.llm.decontamination import mark_contaminated
from tillhouse.llm.jaccard_join import remove_near_duplicates
from tillhouse.llm.line_dedup import drop_frequent_lines
from tillhouse.llm.queries import DECISION_THRESHOLD, RANK_FILE, read_table
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.scratch import materialize


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest non-text columns in a struct to avoid name collisions."""
    passthrough_struct = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough_struct.alias("others"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*map(quoted, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are retained."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < DECISION_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents, and drop documents left blank as a result.

    `n_chars` is recomputed for shortened texts. Texts that were already null or blank are retained.
    """
    cleaned_df = drop_frequent_lines(_pack_columns(docs), min_documents=10)
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(n_dropped > 0, length(text), others.n_chars)")
        cleaned_df = cleaned_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(
        cleaned_df.filter(r"n_dropped = 0 OR text RLIKE '\\S'"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of exact or near duplicates.

    Texts without words never match, so all of them are retained.
    """
    return remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    marked_df = mark_contaminated(
        _pack_columns(docs), benchmark_df, shingle_words=5, threshold=0.8
    )
    return _unpack_columns(marked_df.filter("NOT contaminated"), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, token `ids`, `n_tokens` and the decoded `text`.

    A null text produces no tokens and decodes to an empty string.
    """
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load(RANK_FILE), round_trip=True)
    return encoded_df.selectExpr("doc_id", "ids", "n_tokens", "string(decoded) AS text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
