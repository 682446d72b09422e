"""Data access layer for the shop's tables, shared by all queries."""

from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse import cleaning, schemas
from tillhouse.operators.joins import KeySet, sample_keys
from tillhouse.warehouse import Warehouse

# Fixed as-of date for tenure and recency in the predefined queries, so results are comparable.
REPORTING_DATE = date(2026, 2, 26)


def _apply_corrections(
    df: DataFrame, corrections: list[DataFrame], key: str
) -> DataFrame:
    """Upsert each correction in order, replacing all existing rows with a matching key."""
    for correction_df in corrections:
        unmatched_df = KeySet(correction_df.select(key)).others(df)
        df = correction_df.select(*df.columns).unionByName(unmatched_df)
    return df


class Shop:
    """Raw and cleaned tables, read from a directory of `<export>.parquet` files or a warehouse.

    With exports, cleaning is part of each query's plan and benefits from column pruning.
    With a warehouse, existing silver tables are read directly to avoid reparsing, and accounts,
    orders and lines all reflect merged updates.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self._warehouse = Warehouse(spark, data_dir)

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self:
        """Create a dataset backed by `warehouse`, using its configured layer locations."""
        shop = cls(warehouse.spark, warehouse.root)
        shop._warehouse = warehouse
        return shop

    def _source(self, export_name: str) -> tuple[str, str]:
        bronze = self._warehouse.table("bronze", export_name.removeprefix("raw_"))
        if bronze.exists():
            return bronze.path, bronze.file_format
        return f"{self.folder}/{export_name}.parquet", "parquet"

    def path(self, export_name: str) -> str:
        """Return the storage path of an export listed in `schemas.EXPORT_SCHEMAS`."""
        return self._source(export_name)[0]

    def raw(self, export_name: str) -> DataFrame:
        """Read an export listed in `schemas.EXPORT_SCHEMAS` without cleaning it."""
        return self.spark.read.load(
            *self._source(export_name), schemas.EXPORT_SCHEMAS[export_name]
        )

    def merged_accounts(self) -> list[DataFrame]:
        """Return the typed accounts upserted by merges, or an empty list if no merge has run."""
        silver = self._warehouse.table("silver", "customer")
        if not (silver.exists() and "last_update_id" in silver.schema.names):
            return []
        return [silver.read().filter("last_update_id IS NOT NULL")]

    def merged_orders(self) -> list[DataFrame]:
        """Return each merged booking's current raw record, or an empty list if no merge has run."""
        versions = self._warehouse.table("silver", "booking_versions")
        return [versions.read()] if versions.exists() else []

    @cached_property
    def accounts(self) -> DataFrame:
        """All customer rows, cast to their target types; may contain duplicate IDs."""
        base_df = cleaning.cast_accounts(self.raw("raw_customer"))
        return _apply_corrections(base_df, self.merged_accounts(), "customer_id")

    @cached_property
    def orders(self) -> DataFrame:
        """All order rows, cast to their target types."""
        merged_df = _apply_corrections(
            self.raw("raw_transactions"), self.merged_orders(), "booking_id"
        )
        return cleaning.cast_orders(merged_df)

    @cached_property
    def customers(self) -> DataFrame:
        """Typed customer rows, deduplicated by customer ID."""
        return self._silver("customer")

    @cached_property
    def products(self) -> DataFrame:
        """All cleaned product rows; may contain duplicate IDs."""
        return self._silver("product")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per order line, including the order-level columns."""
        return self._silver("transactions")

    @cached_property
    def sampled_lines(self) -> DataFrame:
        """Order lines sampled with `sample_keys` before any baskets are parsed."""
        if self._warehouse.table("silver", "transactions").exists():
            return sample_keys(self.lines)
        sampled_orders = sample_keys(self.raw("raw_transactions"))
        return cleaning.explode_baskets(cleaning.cast_orders(sampled_orders))

    def _silver(self, entity: str) -> DataFrame:
        if (silver := self._warehouse.table("silver", entity)).exists():
            return silver.read()
        return cleaning.CLEANERS[entity](self.raw(f"raw_{entity}"))
