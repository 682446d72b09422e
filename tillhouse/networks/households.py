"""Identity resolution for accounts that belong to the same person or household."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.dimensions import build_customer_dim
from tillhouse.functions.labels import normalize_key
from tillhouse.functions.sql import named_exprs
from tillhouse.operators.grouping import connected_components
from tillhouse.operators.joins import join_dimension


def resolve_identities(
    accounts: DataFrame, identifiers: Sequence[str] = ("email", "device_id")
) -> DataFrame:
    """Group customer ids that share an identifier, directly or transitively.

    Each id is linked only to the minimum id with the same value. This keeps the edge count linear
    rather than quadratic for widely shared identifiers, such as a kiosk's device id.
    """
    stack_args = ", ".join(
        f"{index}, {column}" for index, column in enumerate(identifiers)
    )
    account_identifiers = (
        accounts.filter("customer_id IS NOT NULL")
        .withColumns({column: normalize_key(column) for column in identifiers})
        .selectExpr(
            "customer_id AS a",
            f"stack({len(identifiers)}, {stack_args}) AS (kind, value)",
        )
        .filter("value IS NOT NULL")
    )
    shared_identifiers = (
        account_identifiers.groupBy("kind", "value")
        .agg(*named_exprs(b="min(a)", greatest="max(a)"))
        .filter("b < greatest")
    )
    edges = (
        join_dimension(
            account_identifiers, shared_identifiers, ["kind", "value"], "inner"
        )
        .filter("a != b")
        .select("a", "b")
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        build_customer_dim(accounts)
        .join(components, "customer_id", "left")
        .select(
            "customer_id",
            *named_exprs(
                group_id="coalesce(group, customer_id)", group_size="coalesce(size, 1)"
            ),
        )
    )
