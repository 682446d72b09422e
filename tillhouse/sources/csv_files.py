"""Reader for CSV files with a header row and one record per line."""

from pyspark.sql import DataFrame, SparkSession


def read_csv(
    spark: SparkSession, path: str, sep: str = ",", escape: str = "\\"
) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header.

    Empty and missing fields are null and extra fields are dropped. Records never span lines, so
    large files are split across tasks. A mismatched header fails the read instead of misaligning
    columns; use `tillhouse.sources.feed` for files with differing headers.
    `escape` escapes quotes inside a quoted value; set it to `"` for files that double their quotes.
    """
    return spark.read.csv(
        path, header=True, sep=sep, escape=escape, enforceSchema=False
    )
