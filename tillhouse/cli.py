"""Load, clean, update and query the shop's warehouse."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.incremental import bookings, customers, loads, months
from tillhouse.plans import layers
from tillhouse.plans.erasure import erase_inactive
from tillhouse.plans.refresh import TASKS, refresh, get_table_sizes
from tillhouse.quality.quarantine import load_with_quarantine
from tillhouse.queries import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.feed import read_feed
from tillhouse.sources.tables import FORMATS, Table
from tillhouse.streaming import jobs as streams
from tillhouse.streaming.inbox import Inbox
from tillhouse.warehouse import ENTITIES_BY_LAYER, Warehouse


def _merge_late_orders(warehouse: Warehouse, records: DataFrame) -> None:
    raw = warehouse.table("bronze", "transactions").read()
    table = warehouse.table("silver", "transactions_by_month")
    if not table.exists():
        months.write_lines_by_month(raw, table.path)
    months.add_new_bookings(raw, records, table.path).filter("touched").show()


# The export that each kind of merge reads, and the job that applies it.
MERGES = {
    "customers": ("customer_updates", customers.merge_customers),
    "orders": ("transaction_updates", bookings.merge_orders),
    "orders-and-mart": ("transaction_updates", bookings.update_product_sales),
    "late-orders": ("transaction_updates", _merge_late_orders),
}


def _stream_product_sales(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    products = warehouse.table("silver", "product").read()
    return streams.track_product_sales(warehouse, inbox, products)


def _stream_customer_rank(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    return streams.track_customer_rank(
        warehouse, inbox, warehouse.table("silver", "customer").read
    )


STREAMS = {
    "order-records": streams.land_order_records,
    "lines": streams.append_lines,
    "product-sales": _stream_product_sales,
    "customer-rank": _stream_customer_rank,
    "hourly-revenue": streams.track_hourly_revenue,
    "booking-status": streams.track_booking_status,
    "failure-bursts": streams.track_failure_bursts,
}


def _warehouse(options: Namespace) -> Warehouse:
    layer_folders = {layer: getattr(options, layer) for layer in ENTITIES_BY_LAYER}
    return Warehouse(
        build_session(), options.root, options.database, layer_folders, options.format
    )


def _read_records(warehouse: Warehouse, export: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(schemas.EXPORT_SCHEMAS[export]).parquet(path)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.out:
        Table(result.sparkSession, options.out).overwrite(result)
    else:
        result.show(options.rows, truncate=60)


def _refresh(options: Namespace) -> None:
    """Rebuild all eight tables from the CSV files, or resume a named run."""
    warehouse = _warehouse(options)
    settings = ("as_of", "run", "strict", "only", "sep", "escape")
    refresh(
        warehouse, options.raw, **{name: getattr(options, name) for name in settings}
    )
    if options.only == TASKS:
        get_table_sizes(warehouse).show()


def _bronze(options: Namespace) -> None:
    """Land one CSV file as an all-text table."""
    formats = options.sep, options.escape, options.format
    layers.build_bronze(
        build_session(), options.entity, options.raw, options.bronze, *formats
    )


def _feed(options: Namespace) -> None:
    """Land a folder of product files with differing headers as one all-text table."""
    feed = read_feed(build_session(), options.raw)
    layers.build_bronze_feed(feed, options.table, options.columns)


def _silver(options: Namespace) -> None:
    """Clean and publish one bronze table."""
    layers.build_silver(_warehouse(options), options.entity, strict=options.strict)


def _quarantine(options: Namespace) -> None:
    """Build silver transactions from the good orders only, and set the others aside."""
    warehouse = _warehouse(options)
    rejected = load_with_quarantine(
        warehouse, warehouse.table("bronze", "transactions").read()
    )
    rejected.groupBy("reason").count().show()


def _gold(options: Namespace) -> None:
    """Publish one mart from the silver tables."""
    warehouse = _warehouse(options)
    warehouse.attach()
    if options.mart == "customer_rank":
        layers.build_customer_rank(warehouse, options.as_of)
    else:
        layers.build_product_sales(warehouse)


def _merge(options: Namespace) -> None:
    """Merge a batch of delivered records into the stored tables."""
    warehouse = _warehouse(options)
    export, job = MERGES[options.kind]
    job(warehouse, _read_records(warehouse, export, options.records))


def _load(options: Namespace) -> None:
    """Carry a delivery of account and order records through bronze, silver and both marts."""
    warehouse = _warehouse(options)
    accounts = _read_records(warehouse, "customer_updates", options.accounts)
    orders = _read_records(warehouse, "transaction_updates", options.orders)
    loads.apply_incremental_load(warehouse, accounts, orders, options.as_of)


def _erase(options: Namespace) -> None:
    """Erase the personal data of accounts without activity since a day."""
    if leftovers := erase_inactive(_warehouse(options), options.inactive_since):
        raise SystemExit(
            "\n".join(["To complete the erasure, delete these folders:", *leftovers])
        )


def _stream(options: Namespace) -> None:
    """Take in the files waiting in a folder and end, or go on at an interval."""
    pace = (
        options.files_per_batch,
        options.interval,
        options.partitions,
        options.max_delay,
    )
    STREAMS[options.name](_warehouse(options), Inbox(options.inbox, *pace))


def _sql(options: Namespace) -> None:
    """Run SQL over the published tables."""
    warehouse = _warehouse(options)
    warehouse.attach()
    _write_or_show(warehouse.sql(options.statement), options)


def _query(options: Namespace) -> None:
    """Run a ready-made query."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def _list(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    stored, dialect, raw, dated, strict, output = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    stored.add_argument(
        "--format", choices=FORMATS, help="the format of new tables (parquet)"
    )
    dialect.add_argument("--sep", default=",", help="the field separator")
    dialect.add_argument(
        "--escape", default="\\", help='what precedes an inner quote; may be "'
    )
    located = ArgumentParser(add_help=False, parents=[stored])
    located.add_argument("--root", required=True, help="the warehouse's folder")
    located.add_argument(
        "--database", default=Warehouse.database, help="its name in the catalog"
    )
    for layer in ENTITIES_BY_LAYER:
        located.add_argument(
            f"--{layer}", help=f"the layer's folder, if not <root>/{layer}"
        )
    raw.add_argument(
        "--raw", required=True, help="the folder of the delivered CSV files"
    )
    dated.add_argument(
        "--as-of", type=date.fromisoformat, help="day to count tenure to (today)"
    )
    strict.add_argument("--strict", action="store_true", help="fail on unreadable text")
    output.add_argument("--out", help="store the whole result in this folder")
    output.add_argument("--rows", type=int, default=50, help="rows to print otherwise")

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        command.set_defaults(command=run)
        return command

    command = add(_refresh, raw, dialect, located, dated, strict)
    command.add_argument("--run", help="a name for the run; give it again to resume")
    command.add_argument(
        "--only", nargs="+", choices=TASKS, default=TASKS, help="tasks to do now"
    )

    command = add(_bronze, raw, dialect, stored)
    command.add_argument("entity", choices=ENTITIES_BY_LAYER["bronze"])
    command.add_argument(
        "--bronze", required=True, help="the folder of the bronze tables"
    )

    command = add(_feed, raw)
    command.add_argument("--table", required=True, help="the folder of the new table")
    command.add_argument("--columns", nargs="+", default=layers.PRODUCT_FEED_COLUMNS)

    add(_silver, located, strict).add_argument(
        "entity", choices=ENTITIES_BY_LAYER["silver"]
    )
    add(_quarantine, located)
    add(_gold, located, dated).add_argument("mart", choices=ENTITIES_BY_LAYER["gold"])

    command = add(_merge, located)
    command.add_argument("kind", choices=MERGES)
    command.add_argument(
        "--records", required=True, help="a Parquet file or folder of records"
    )

    command = add(_load, located, dated)
    command.add_argument("--accounts", required=True, help="Parquet account records")
    command.add_argument("--orders", required=True, help="Parquet order records")

    command = add(_erase, located)
    command.add_argument(
        "--inactive-since", required=True, type=date.fromisoformat, help="a day"
    )

    command = add(_stream, located)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    command.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    command.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first start"
    )
    command.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    command.add_argument(
        "--max-delay",
        type=float,
        default=Inbox.max_delay,
        help="seconds that a table may lag",
    )

    add(_sql, located, output).add_argument("statement")

    command = add(_query, output)
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument(
        "--data", required=True, help="a folder of exports, or a warehouse"
    )

    add(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with its error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(options)
