"""Erase the PII of long-inactive accounts from every table in a warehouse.

Rows and sales metrics are preserved; only the PII columns are set to null.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import marts
from tillhouse.cleaning import cast_accounts, cast_orders
from tillhouse.functions.dates import midnight_literal
from tillhouse.functions.parsing import parse
from tillhouse.functions.sql import named_exprs, quoted
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.rows import union_all
from tillhouse.parallel import run_in_parallel
from tillhouse.scratch import materialize
from tillhouse.shop import Shop
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import FORMATS, Table
from tillhouse.warehouse import ENTITIES_BY_LAYER, Warehouse

PII_COLUMNS = (
    "first_name",
    "last_name",
    "name",
    "username",
    "email",
    "birthdate",
    "device_id",
    "home_location_lat",
    "home_location_long",
    "shipment_location_lat",
    "shipment_location_long",
)
_ALL_LAYERS = (*ENTITIES_BY_LAYER, "quarantine")


def _with_account(df: DataFrame) -> DataFrame:
    """Add `_account`, the typed customer id, to a raw or typed DataFrame."""
    is_raw = dict(df.dtypes)["customer_id"] == "string"
    account_id = parse("customer_id", "bigint") if is_raw else F.col("customer_id")
    return df.withColumn("_account", account_id)


def get_account_activity(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return each `_account`, flagged `inactive` if it has activity dates, all before the cutoff.

    Activity covers signups and orders of any status, from the export and from later deliveries.
    """
    shop = Shop.of(warehouse)
    accounts = union_all(
        cast_accounts(shop.raw("raw_customer")), *shop.merged_accounts()
    )
    orders = cast_orders(union_all(shop.raw("raw_transactions"), *shop.merged_orders()))
    activity = union_all(
        accounts.select(
            "customer_id",
            *named_exprs(known="true", old=f"first_join_date < DATE'{cutoff}'"),
        ),
        orders.select(
            "customer_id", *named_exprs(old=f"created_at < {midnight_literal(cutoff)}")
        ),
    )
    return (
        activity.groupBy(*named_exprs(_account="customer_id"))
        .agg(
            *named_exprs(
                known="bool_or(known)", inactive="coalesce(bool_and(old), false)"
            )
        )
        .filter("known AND _account IS NOT NULL")
        .drop("known")
    )


def erase_inactive(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Erase the PII of accounts inactive since the cutoff, and return folders to delete manually.

    Each affected table is fully overwritten, so an interrupted erasure is safe to rerun. Replaced
    and staged files written by this run are removed. The library never deletes another run's files
    or rewrites the output of a streaming file sink: those folders are returned, and the erasure is
    complete only once the operator has deleted them.
    """
    spark = warehouse.spark
    inactive = materialize(get_account_activity(warehouse, cutoff).filter("inactive"))
    tables = [
        warehouse.table(layer, entity)
        for layer in _ALL_LAYERS
        for folder in [warehouse.layer_folder(layer)]
        for entity in _list_tables(FileSystem(spark, folder), folder)
    ]
    folders_to_delete = run_in_parallel(
        spark, *(partial(_erase_from_table, table, inactive) for table in tables)
    )
    return [folder for folders in folders_to_delete for folder in folders]


def _list_tables(fs: FileSystem, layer_folder: str) -> list[str]:
    """List a layer's tables, including any whose folder was moved by an interrupted write."""
    names = {*fs.names(layer_folder), *fs.names(f"{layer_folder}/_writes")}
    return sorted(name for name in names if not name.startswith("_"))


def _erase_from_table(table: Table, inactive: DataFrame) -> list[str]:
    fs = FileSystem(table.spark, table.path)
    if not (table.exists() and any(fs.data_files(table.path))):
        return []
    df = table.read()
    pii_columns = [name for name in df.columns if name in PII_COLUMNS]
    if not pii_columns or "customer_id" not in df.columns:
        return []
    flagged_df = join_dimension(
        _with_account(df), inactive.toDF("_account", "_erased"), "_account"
    )
    has_pii = " OR ".join(f"{name} IS NOT NULL" for name in pii_columns)
    if not flagged_df.filter(f"_erased AND ({has_pii})").isEmpty():
        if fs.exists(f"{table.path}/_spark_metadata"):
            return [table.path]
        redacted_df = flagged_df.withColumns(
            {c: F.expr(f"if(_erased, NULL, {c})") for c in pii_columns}
        )
        redacted_df = redacted_df.select(*map(quoted, df.columns))
        table.overwrite(
            _sort_by_rank(redacted_df)
            if marts.RANK_COLUMN in df.columns
            else redacted_df
        )
    table.staging.expire(keep=0)
    layer_folder, name = table.path.rsplit("/", 1)
    auxiliary_folders = (
        f"{layer_folder}/{subfolder}/{name}"
        for subfolder in ("_replaced", "_writes", "_changes")
    )
    return [
        folder
        for folder in auxiliary_folders
        if any(file.endswith(FORMATS) for file in fs.all_files(folder))
    ]


def _sort_by_rank(mart: DataFrame) -> DataFrame:
    return mart.orderBy(marts.RANK_COLUMN, "customer_id")


def build_erasure_report(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Report each account's `erased` flag, remaining PII values and sales metrics."""

    def count_pii_values(layer: str, entity: str, output_col: str) -> DataFrame:
        df = _with_account(warehouse.table(layer, entity).read())
        not_null_flags = (
            f"int({column} IS NOT NULL)"
            for column in PII_COLUMNS
            if column in df.columns
        )
        return df.selectExpr(
            "_account", f"{' + '.join(not_null_flags)} AS {output_col}"
        )

    def read_published(layer: str, entity: str, *columns: str) -> DataFrame:
        return _with_account(warehouse.published(layer, entity)).select(
            "_account", *columns
        )

    report_columns = ("email", "name", "total_orders", "total_spent")
    return (
        union_all(
            get_account_activity(warehouse, cutoff),
            count_pii_values("bronze", "customer", "bronze_values"),
            count_pii_values("bronze", "transactions", "bronze_values"),
            count_pii_values("silver", "transactions", "line_values"),
            read_published("silver", "customer", "email"),
            read_published("gold", "customer_rank", *report_columns[1:]),
        )
        .groupBy(*named_exprs(customer_id="_account"))
        .agg(
            *named_exprs(
                erased="bool_or(inactive)",
                bronze_values="coalesce(sum(bronze_values), 0)",
                line_values="coalesce(sum(line_values), 0)",
                **{name: f"max({name})" for name in report_columns},
            )
        )
        .filter("erased IS NOT NULL")
    )
