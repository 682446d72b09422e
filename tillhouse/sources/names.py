"""Look up and update table locations in the Spark catalog."""

import json
import re

from pyspark.sql import SparkSession

from tillhouse.functions.sql import literal
from tillhouse.sources.filesystem import FileSystem


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata; `folder` is its base directory, even during a write."""
    (metadata_json,) = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER({literal(name)}) AS JSON"
    ).first()
    metadata = json.loads(metadata_json)
    if location := metadata.get("location"):
        table_dir = re.sub(r"\{([^,{}]+),.*", r"\1", location)
        metadata["folder"] = FileSystem(spark, table_dir).qualified(table_dir)
    return metadata


def is_registered_at(spark: SparkSession, name: str | None, table_dir: str) -> bool:
    """Return whether `name` is registered in the catalog and points to `table_dir`."""
    is_registered = name is not None and spark.catalog.tableExists(name)
    return is_registered and describe_table(spark, name).get("folder") == table_dir


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Atomically set a table's location to a directory or a glob starting with `{<table dir>,`."""
    spark.sql(
        f"ALTER TABLE IDENTIFIER({literal(name)}) SET LOCATION {literal(location)}"
    )
