"""Register file-based tables as external tables in the Spark catalog.

A catalog entry references the table's directory instead of copying it, so the data is computed and
stored once, and reads by name and by path stay consistent.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import literal, quoted
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.names import describe_table
from tillhouse.sources.tables import Table


def publish(table: Table, name: str) -> None:
    """Register the table as `database.table`, or refresh its entry and add any new columns."""
    spark = table.spark
    column_ddl = {
        field.name.lower(): f"{quoted(field.name)} {field.dataType.simpleString()}"
        for field in table.schema
    }
    identifier = f"IDENTIFIER({literal(name)})"
    if not spark.catalog.tableExists(name):
        spark.sql(f"""CREATE TABLE {identifier} ({", ".join(column_ddl.values())})
            USING {table.file_format} LOCATION {literal(table.path)}""")
        return
    if resolve_table(spark, name).path != table.path:
        raise ValueError(
            f"{name} already names a table in another folder than {table.path}"
        )
    spark.catalog.refreshTable(name)
    existing_columns = {column.lower() for column in spark.table(name).columns}
    if new_columns := [
        ddl for column, ddl in column_ddl.items() if column not in existing_columns
    ]:
        spark.sql(f"ALTER TABLE {identifier} ADD COLUMNS ({', '.join(new_columns)})")


def resolve_table(spark: SparkSession, name: str) -> Table:
    """Resolve a catalog name to its underlying `Table`."""
    metadata = describe_table(spark, name)
    if metadata.get("provider") not in ("parquet", "orc") or metadata.get(
        "partition_columns"
    ):
        raise ValueError(f"{name} is not an unpartitioned Parquet or ORC table")
    return Table(
        spark, metadata["folder"], file_format=metadata["provider"], catalog_name=name
    )


def overwrite_catalog_table(df: DataFrame, name: str) -> None:
    """Overwrite `database.table` with the same semantics as `Table.overwrite`.

    If the table does not exist, it is created under its database's location.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        table = resolve_table(spark, name)
    else:
        database, table_name = name.rsplit(".", 1)
        table = Table(
            spark, f"{spark.catalog.getDatabase(database).locationUri}/{table_name}"
        )
    table.overwrite(df)
    publish(table, name)


def create_database(spark: SparkSession, database: str, directory: str) -> None:
    """Create a database in the given directory if the database does not already exist."""
    location = literal(FileSystem(spark, directory).qualified(directory))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({literal(database)}) LOCATION {location}"
    )
