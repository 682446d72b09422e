"""Customer updates: current-state upserts, SCD Type 2 history and point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.cleaning import clean_customers, cast_accounts, cast_orders
from tillhouse.dimensions import build_customer_dim
from tillhouse.functions.parsing import parse
from tillhouse.functions.sql import named_exprs
from tillhouse.incremental.deliveries import append_new_records
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.joins import sample_keys, latest_at_or_before, join_dimension
from tillhouse.operators.ordering import OrderedRows
from tillhouse.operators.rows import union_all
from tillhouse.parallel import run_in_parallel
from tillhouse.warehouse import Warehouse

TRACKED_COLUMNS = ("email", "device_type", "home_location")

# Each customer row stores its source record's version, so an older update cannot overwrite it.
_VERSION_TYPES = {"last_update_id": "bigint", "last_delivered_at": "timestamp"}
_VERSION_COLUMN_NAMES = {
    "update_id": "last_update_id",
    "delivered_at": "last_delivered_at",
}
_HAS_ID = "customer_id IS NOT NULL"


def initialize_customers(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Publish exported customers with a non-null id as the initial table for `merge_customers`."""
    null_version_exprs = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in _VERSION_TYPES.items()
    }
    customers = (
        clean_customers(raw_df)
        .filter(_HAS_ID)
        .select("*", *named_exprs(**null_version_exprs))
    )
    return warehouse.publish("silver", "customer", customers.orderBy("customer_id"))


def merge_customers(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert the latest record for each customer into silver and return the updated table.

    Records without a parseable id go to `quarantine/customer_updates`.
    """
    table = warehouse.table("silver", "customer", cluster_by=["customer_id"])
    table.add_columns(**_VERSION_TYPES)
    valid_df = (
        cast_accounts(records).filter(_HAS_ID).withColumnsRenamed(_VERSION_COLUMN_NAMES)
    )
    invalid_df = records.filter(parse("customer_id", "bigint").isNull())

    def get_latest_per_customer(df: DataFrame) -> DataFrame:
        return keep_latest(
            df, ["customer_id"], order=("last_delivered_at", "last_update_id")
        )

    run_in_parallel(
        warehouse.spark,
        lambda: table.merge(valid_df, ["customer_id"], get_latest_per_customer),
        lambda: append_new_records(
            warehouse.table("quarantine", "customer_updates"), invalid_df
        ),
    )
    return warehouse.register("silver", "customer", table)


def build_scd2_history(
    customers: DataFrame,
    records: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build each customer's SCD Type 2 history of the tracked columns, with validity intervals.

    The exported row is the initial version, with a null `valid_from`. Only the last record per
    customer and delivery time is used, and it creates a version only if a tracked column changes.
    """
    state_expr = f"struct({', '.join(tracked_columns)}) AS state"
    dedup_keys = ["customer_id", "delivered_at"]
    updates = cast_accounts(records).selectExpr(*dedup_keys, "update_id", state_expr)
    states = union_all(
        customers.selectExpr("customer_id", state_expr),
        keep_latest(updates, dedup_keys).drop("update_id"),
    ).filter(_HAS_ID)
    changes = (
        OrderedRows(states, "customer_id", "delivered_at")
        .previous("before", "struct(customer_id, state)")
        .rows()
        .filter("NOT before <=> struct(customer_id, state)")
        .drop("before")
    )
    return (
        OrderedRows(changes, "customer_id", "delivered_at")
        .running_total("version", "1", within=["customer_id"])
        .following("after", "struct(customer_id, delivered_at)")
        .rows()
        .selectExpr(
            "customer_id",
            "int(version) AS version",
            "state.*",
            "delivered_at AS valid_from",
            "if(after.customer_id = customer_id, after.delivered_at, NULL) AS valid_to",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )


def with_home_at_order_time(
    accounts: DataFrame, account_updates: DataFrame, order_updates: DataFrame
) -> DataFrame:
    """Add the customer's home region as of the order time to each order update.

    Uses the latest account update delivered at or before that time, falling back to the export.
    `home_source` records which was used.
    """
    orders = cast_orders(order_updates).select(
        "update_id", "booking_id", "customer_id", "created_at"
    )
    home_updates = cast_accounts(account_updates).selectExpr(
        "customer_id",
        "delivered_at",
        "update_id AS move_id",
        "home_location AS updated_home",
    )
    customer_dim = build_customer_dim(
        accounts, exported_home="home_location", is_exported="true"
    )
    as_of_df = latest_at_or_before(
        orders.distinct(), home_updates, "customer_id", "created_at", "delivered_at"
    )
    return join_dimension(
        as_of_df, customer_dim, "customer_id", sample=sample_keys(orders)
    ).select(
        *orders.columns,
        *named_exprs(
            home_location="if(move_id IS NOT NULL, updated_home, exported_home)",
            home_source="""CASE WHEN move_id IS NOT NULL THEN 'update'
                WHEN is_exported THEN 'export' ELSE 'unknown' END""",
        ),
    )
