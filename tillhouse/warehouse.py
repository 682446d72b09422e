"""Storage locations and catalog names for the bronze, silver and gold tables."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.parallel import run_in_parallel
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources import catalog
from tillhouse.sources.tables import Table

# Each layer is built from the one before it.
ENTITIES_BY_LAYER = {
    "bronze": ("customer", "product", "transactions"),
    "silver": ("customer", "product", "transactions"),
    "gold": ("customer_rank", "product_sales"),
}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at `<root>/<layer>/<entity>` and registered as `<database>.<layer>_<entity>`.

    `layer_folders` overrides the location of individual layers. New tables are written in
    `file_format`, Parquet by default; the format of an existing table is detected from its files.
    """

    spark: SparkSession
    root: str
    database: str = "shop"
    layer_folders: Mapping[str, str] = field(default_factory=dict)
    file_format: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark), f"scratch_{uuid.uuid4().hex}")

    def layer_folder(self, layer: str) -> str:
        """Return the directory containing a layer's tables."""
        return self.layer_folders.get(layer) or f"{self.root}/{layer}"

    def folder(self, layer: str, entity: str) -> str:
        """Return a table's storage path."""
        return f"{self.layer_folder(layer)}/{entity}"

    def name(self, layer: str, entity: str) -> str:
        """Return a table's qualified catalog name."""
        return f"{self.database}.{layer}_{entity}"

    def table(self, layer: str, entity: str, cluster_by: Sequence[str] = ()) -> Table:
        """Return the path-based `Table` for a layer and entity."""
        return Table(
            self.spark,
            self.folder(layer, entity),
            file_format=self.file_format,
            cluster_by=cluster_by,
            catalog_name=self.name(layer, entity),
        )

    def published(self, layer: str, entity: str) -> DataFrame:
        """Read a table through the catalog after recovering any interrupted commit."""
        self.table(layer, entity).staging.finish()
        self.spark.catalog.refreshTable(self.name(layer, entity))
        return self.spark.table(self.name(layer, entity))

    def publish(self, layer: str, entity: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it in the catalog and return its stored rows."""
        table = self.table(layer, entity)
        table.overwrite(df)
        return self.register(layer, entity, table)

    def register(self, layer: str, entity: str, table: Table) -> DataFrame:
        """Create or refresh a table's catalog entry and return its rows."""
        catalog.create_database(self.spark, self.database, f"{self.root}/catalog")
        catalog.publish(table, self.name(layer, entity))
        return self.spark.table(self.name(layer, entity))

    def attach(self) -> None:
        """Register the existing silver tables and marts, for use with a non-persistent catalog."""

        def register_if_exists(layer: str, entity: str) -> None:
            if (table := self.table(layer, entity)).exists():
                self.register(layer, entity, table)

        table_ids = [
            (layer, entity)
            for layer in ("silver", "gold")
            for entity in ENTITIES_BY_LAYER[layer]
        ]
        run_in_parallel(
            self.spark,
            *(partial(register_if_exists, *table_id) for table_id in table_ids),
        )

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the published tables, replacing `${database}` with the database name."""
        for layer, entities in ENTITIES_BY_LAYER.items():
            for entity in entities:
                is_referenced = f"{layer}_{entity}" in statement.lower()
                if is_referenced and self.spark.catalog.tableExists(
                    self.name(layer, entity)
                ):
                    self.published(layer, entity)
        return self.spark.sql(statement.replace("${database}", self.database))
