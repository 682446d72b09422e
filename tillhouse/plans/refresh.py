"""Full warehouse refresh from the three CSV files, with support for resuming interrupted runs."""

import json
import logging
import re
import time
import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_today
from tillhouse.functions.sql import literal, named_exprs, quoted
from tillhouse.operators.rows import union_all
from tillhouse.parallel import run_in_parallel
from tillhouse.plans import layers
from tillhouse.shop import Shop
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Table
from tillhouse.warehouse import ENTITIES_BY_LAYER, Warehouse

log = logging.getLogger(__name__)

TASKS = tuple(
    f"{layer}_{entity}"
    for layer, entities in ENTITIES_BY_LAYER.items()
    for entity in entities
)


class RunLog:
    """Track a run's completed tasks with one empty marker file each under `_runs/<run>/`."""

    def __init__(self, warehouse: Warehouse, run: str):
        if not re.fullmatch(r"\w[\w.-]*", run):
            raise ValueError(
                f"a run name takes letters, digits, dots and hyphens only: {run!r}"
            )
        self._folder = f"{warehouse.root}/_runs/{run}"
        self._storage = FileSystem(warehouse.spark, warehouse.root)

    def begin(self, inputs: dict[str, str | None], as_of: date | None) -> date:
        """Save a new run's inputs, or validate that they match on resume. Return the as-of date."""
        path = f"{self._folder}/inputs.json"
        if not self.is_finished("inputs"):
            self._storage.write_text(
                path, json.dumps({**inputs, "as_of": str(as_of or utc_today())})
            )
            self.record("inputs")
        saved_inputs = json.loads(self._storage.read_text(path))
        for name, value in {
            **inputs,
            "as_of": str(as_of or saved_inputs["as_of"]),
        }.items():
            if value != saved_inputs[name]:
                raise ValueError(
                    f"the run began with {name} {saved_inputs[name]!r}, not {value!r}"
                )
        return date.fromisoformat(saved_inputs["as_of"])

    def is_finished(self, task: str) -> bool:
        """Return whether the task has written and published its table in this run."""
        return self._storage.exists(f"{self._folder}/{task}.done")

    def record(self, task: str) -> None:
        """Mark the task as completed."""
        self._storage.write_text(f"{self._folder}/{task}.done", "")


def _build_jobs(
    warehouse: Warehouse, inputs: dict[str, str | None], as_of: date, strict: bool
) -> dict[str, Callable[[], DataFrame]]:
    bronze_folder = warehouse.layer_folder("bronze")
    jobs = {
        "gold_customer_rank": partial(layers.build_customer_rank, warehouse, as_of),
        "gold_product_sales": partial(layers.build_product_sales, warehouse),
    }
    for entity in ENTITIES_BY_LAYER["bronze"]:
        jobs[f"bronze_{entity}"] = partial(
            layers.build_bronze,
            warehouse.spark,
            entity,
            bronze_folder=bronze_folder,
            **inputs,
        )
        jobs[f"silver_{entity}"] = partial(
            layers.build_silver, warehouse, entity, strict=strict
        )
    return jobs


def refresh(
    warehouse: Warehouse,
    raw_folder: str,
    as_of: date | None = None,
    run: str | None = None,
    strict: bool = False,
    only: Collection[str] = TASKS,
    sep: str = ",",
    escape: str = "\\",
) -> list[str]:
    """Build bronze, then silver, then gold, and return the names of the tasks that ran.

    Tasks within a layer run in parallel and share only storage. If one fails, its exception is
    raised after the others finish, and no downstream layer starts. Rerunning with the same `run`
    skips completed tasks, provided the input files, CSV dialect (`sep` and `escape`), table
    format and as-of date are unchanged. With `only`, the run stops at the first layer that it
    leaves incomplete.
    """
    if unknown_tasks := set(only) - set(TASKS):
        raise ValueError(f"unknown tasks: {', '.join(sorted(unknown_tasks))}")
    run = run or uuid.uuid4().hex
    run_log = RunLog(warehouse, run)
    inputs = {
        "raw_folder": FileSystem(warehouse.spark, raw_folder).qualified(raw_folder),
        "sep": sep,
        "escape": escape,
        "file_format": warehouse.file_format,
    }
    jobs = _build_jobs(warehouse, inputs, run_log.begin(inputs, as_of), strict)
    pending_tasks = [task for task in TASKS if not run_log.is_finished(task)]
    log.info("run %s has %d of %d tasks to do", run, len(pending_tasks), len(TASKS))
    if len(pending_tasks) < len(TASKS):
        warehouse.attach()

    def run_task(task: str) -> str:
        start = time.monotonic()
        jobs[task]()
        run_log.record(task)
        log.info("run %s finished %s in %.1f s", run, task, time.monotonic() - start)
        return task

    executed_tasks = []
    for layer in ENTITIES_BY_LAYER:
        layer_tasks = [task for task in pending_tasks if task.startswith(layer)]
        selected_tasks = [task for task in layer_tasks if task in only]
        executed_tasks += run_in_parallel(
            warehouse.spark, *(partial(run_task, task) for task in selected_tasks)
        )
        if selected_tasks != layer_tasks:
            break
    return executed_tasks


def get_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return row and column counts for each of the eight tables, read from storage."""

    def get_table_size(layer: str, entity: str) -> DataFrame:
        df = warehouse.table(layer, entity).read()
        return df.agg(
            *named_exprs(
                table_name=literal(f"{layer}_{entity}"),
                row_count="count(*)",
                column_count=str(len(df.columns)),
            )
        )

    jobs = [
        partial(get_table_size, layer, entity)
        for layer in ENTITIES_BY_LAYER
        for entity in ENTITIES_BY_LAYER[layer]
    ]
    return union_all(*run_in_parallel(warehouse.spark, *jobs))


def summarise_table_contents(warehouse: Warehouse) -> DataFrame:
    """Return each table's file format, row count, null count and total string length.

    Used to compare two warehouses. The last two metrics are null for tables that are
    deduplicated to one row per customer.
    """

    def summarise_table(layer: str, entity: str) -> DataFrame:
        table = Table(warehouse.spark, warehouse.folder(layer, entity))
        df = table.read()
        null_flags = [f"int({quoted(name)} IS NULL)" for name in df.columns]
        string_columns = [
            quoted(name) for name, dtype in df.dtypes if dtype == "string"
        ]
        is_deduplicated = layer != "bronze" and entity.startswith("customer")
        sum_template = "bigint(NULL)" if is_deduplicated else "coalesce(sum({}), 0)"
        return df.agg(
            *named_exprs(
                table_name=literal(f"{layer}_{entity}"),
                stored_format=literal(table.file_format),
                row_count="count(*)",
                null_values=sum_template.format(" + ".join(null_flags)),
                text_length=sum_template.format(
                    " + ".join(f"nvl(length({name}), 0L)" for name in string_columns)
                ),
            )
        )

    jobs = [
        partial(summarise_table, layer, entity)
        for layer in ENTITIES_BY_LAYER
        for entity in ENTITIES_BY_LAYER[layer]
    ]
    return union_all(*run_in_parallel(warehouse.spark, *jobs))


def load_exports(warehouse: Warehouse, shop: Shop, as_of: date | None = None) -> None:
    """Build all eight tables from a shop's raw tables instead of from CSV files."""

    def load_entity(entity: str) -> None:
        warehouse.table("bronze", entity).overwrite(shop.raw(f"raw_{entity}"))
        layers.build_silver(warehouse, entity)

    run_in_parallel(
        warehouse.spark,
        *(partial(load_entity, entity) for entity in ENTITIES_BY_LAYER["bronze"]),
    )
    run_in_parallel(
        warehouse.spark,
        partial(layers.build_customer_rank, warehouse, as_of),
        partial(layers.build_product_sales, warehouse),
    )
