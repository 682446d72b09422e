"""DataFrame helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.functions.sql import quoted

# The join key for results is a fingerprint of both id and text, so null ids still match, rows that
# share an id keep their own results, and duplicate rows get identical results.
ROW_KEY = list(FINGERPRINT_COLUMNS)


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's `ROW_KEY` along with the given columns."""
    return docs.select(*fingerprint("doc_id", "text"), *columns)


def join_results(
    docs: DataFrame, results_df: DataFrame, **output_exprs: str
) -> DataFrame:
    """Left join results onto the documents, replacing any existing columns with the same names.

    `results_df` must have at most one row per `ROW_KEY`. Each output is a SQL expression over the
    `doc` struct and the columns of `results_df`, which are null for unmatched documents.
    """
    doc_columns = [
        f"doc.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in output_exprs
    ]
    return (
        select_with_row_key(docs, F.struct("*").alias("doc"))
        .join(results_df, ROW_KEY, "left")
        .selectExpr(
            *doc_columns, *(f"{sql} AS {name}" for name, sql in output_exprs.items())
        )
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a sample of at most `limit` labelled document ids.

    Ids are sampled by hash, so the sample is deterministic. Null labels are ignored, and
    conflicting labels resolve to the maximum.
    """
    sampled_labels = (
        labels.selectExpr("doc_id", f"int({quoted(label_col)}) AS label")
        .filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
