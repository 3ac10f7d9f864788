"""Refresh pipeline: build and test the warehouse, then build and test the mart."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from enum import StrEnum
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row

from tallyhouse.domain import LoadStatus
from tallyhouse.operators import incremental
from tallyhouse.operators.drift import find_drift
from tallyhouse.operators.incremental import Increment, SourceFacts, Transform
from tallyhouse.operators.quality import run_checks
from tallyhouse.plans.checks import MART_CHECKS, WAREHOUSE_CHECKS
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import (
    DIMENSIONS,
    FACT_TABLE,
    derive_mart,
    fact_transaction,
    read_stored_mart,
)
from tallyhouse.plans.warehouse import derive_warehouse, read_stored_warehouse
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.janitor import DEFAULT_GRACE
from tallyhouse.sources.ledger import LOADS
from tallyhouse.sources.store import MART, WAREHOUSE, Store
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Maximum number of in-progress loads the cursor can advance past. Hitting the limit affects run time, not row counts.
MAX_STRAGGLERS = 10_000

_LAYER_TITLES = {WAREHOUSE: "warehouse", MART: "mart"}


class RefreshStrategy(StrEnum):
    """Update strategy for the warehouse transactions and the fact table. All other tables are always overwritten.

    ``APPEND`` is ``INCREMENTAL`` without the lookup of rows to replace, so its cost does not grow with table size. It
    is correct as long as stored transactions are immutable, which is true of everything the loaders write.

    ``SYNC`` produces the same rows as ``FULL``, but rewrites only the files with changed or deleted rows.
    """

    INCREMENTAL = "incremental"
    APPEND = "append"
    CATCH_UP = "catch_up"
    SYNC = "sync"
    FULL = "full"


class StepState(StrEnum):
    DONE = "done"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass
class RefreshReport:
    """Summary of a refresh: step states, increments and check results per layer, and bytes freed per path."""

    steps: dict[str, StepState] = field(default_factory=dict)
    increments: dict[str, Increment] = field(default_factory=dict)
    check_results: dict[str, list[Row]] = field(default_factory=dict)
    freed: dict[str, int] = field(default_factory=dict)

    @property
    def failed_checks(self) -> list[Row]:
        return [
            result
            for results in self.check_results.values()
            for result in results
            if result.failures
        ]

    def built(self, layer: str, increment: Increment) -> None:
        self.increments[layer] = increment
        self.steps[f"build_{_LAYER_TITLES[layer]}"] = StepState.DONE

    def tested(self, layer: str, results: list[Row]) -> None:
        self.check_results[layer] = results
        has_failures = any(result.failures for result in results)
        self.steps[f"test_{_LAYER_TITLES[layer]}"] = (
            StepState.FAILED if has_failures else StepState.DONE
        )

    def skipped(self, layer: str) -> None:
        self.steps |= {
            f"{step}_{_LAYER_TITLES[layer]}": StepState.SKIPPED
            for step in ("build", "test")
        }


def refresh(
    store: Store,
    as_of: datetime,
    layers: Collection[str] = (WAREHOUSE, MART),
    strategy: RefreshStrategy = RefreshStrategy.INCREMENTAL,
    *,
    grace: timedelta = DEFAULT_GRACE,
    ignore_failed_checks: bool = False,
) -> RefreshReport:
    """Build and test the given layers, computing user ages at ``as_of``.

    Warehouse checks run even if only the mart is requested. If any fail, the mart build is skipped unless
    ``ignore_failed_checks`` is set; nothing is rolled back. Each table is updated atomically, so an interrupted
    refresh is safe to rerun.

    Readers of a replaced table have the ``grace`` period to finish. Each refresh ends by deleting the versions that
    this run wrote and replaced at least ``grace`` ago. ``Store.unused_paths`` lists those left by earlier runs.
    """
    if unknown_layers := set(layers) - {WAREHOUSE, MART}:
        raise ValueError(f"Unknown layers: {', '.join(sorted(unknown_layers))}")
    report = RefreshReport()
    if WAREHOUSE in layers:
        report.built(WAREHOUSE, build_warehouse(store, strategy))
    warehouse = read_stored_warehouse(store)
    report.tested(WAREHOUSE, run_checks(store.spark, warehouse, WAREHOUSE_CHECKS))
    if MART in layers and report.failed_checks and not ignore_failed_checks:
        report.skipped(MART)
    elif MART in layers:
        report.built(MART, build_mart(store, warehouse, as_of, strategy))
        report.tested(
            MART, run_checks(store.spark, read_stored_mart(store), MART_CHECKS)
        )
    for failed_check in report.failed_checks:
        logger.warning("Check failed on %s.%s (%s): %d failures", *failed_check)
    report.freed = store.janitor.sweep(grace)
    return report


def build_warehouse(
    store: Store, strategy: RefreshStrategy = RefreshStrategy.INCREMENTAL
) -> Increment:
    """Write the five warehouse tables from the stored transactions and the master data."""
    warehouse = derive_warehouse(store)

    def update_transactions() -> Increment:
        # Read the load audit first, so every load it shows as closed has all of its rows in the source.
        source_metadata = find_open_loads(store[LOADS])
        return update_table(
            store.table(WAREHOUSE, "transactions"),
            warehouse["transactions"],
            strategy,
            known=source_metadata,
        )

    replace_other_tables = partial(
        replace_tables, store, WAREHOUSE, warehouse, warehouse.keys() - {"transactions"}
    )
    return run_in_parallel(store.spark, update_transactions, replace_other_tables)[0]


def find_open_loads(loads: DataFrame) -> SourceFacts:
    """Find the loads whose rows may still change: future loads and in-progress loads (stragglers).

    A crashed load stays in progress until it is rolled back, and must not block later loads from being finalized.
    """
    in_progress = loads.filter(f"process_status = '{LoadStatus.IN_PROGRESS}'").select(
        "load_id"
    )
    open_loads = (
        in_progress.union(loads.selectExpr("max(load_id) + 1"))
        .dropna()
        .orderBy("load_id")
    )
    *stragglers, first_open_load = [
        load_id for (load_id,) in open_loads.take(MAX_STRAGGLERS + 1)
    ] or [None]
    return SourceFacts(first_open_load=first_open_load, stragglers=stragglers)


def build_mart(
    store: Store,
    warehouse: Layer,
    as_of: datetime,
    strategy: RefreshStrategy = RefreshStrategy.INCREMENTAL,
    carried: Sequence[str] = (),
) -> Increment:
    """Overwrite the four dimensions, then update the fact table. Dimension keys are looked up once, on insert.

    The stored warehouse is already clustered by day, so facts are written without a shuffle.
    """
    replace_tables(store, MART, derive_mart(warehouse, as_of), DIMENSIONS)
    dimensions = read_stored_mart(store)
    fact_table = store.table(MART, FACT_TABLE)
    source_metadata = SourceFacts(warehouse.known_row_count("transactions"))
    return update_table(
        fact_table,
        warehouse["transactions"],
        strategy,
        lambda df: fact_transaction(df, dimensions, *carried),
        source_metadata,
    )


def detect_layer_drift(store: Store) -> DataFrame:
    """Detect drift between the ledger and the warehouse, and between the warehouse and the mart if it exists.

    Returns ``layer, transaction_id, drift``. Transactions awaiting the next refresh also count as missing. Facts whose
    user or currency was added to its dimension later count as changed. Nothing is written to the store.
    """
    workspace = Workspace(store.spark)
    expected = {(WAREHOUSE, "transactions"): derive_warehouse(store)["transactions"]}
    if store.table(MART, FACT_TABLE).exists:
        expected[MART, FACT_TABLE] = fact_transaction(
            read_stored_warehouse(store)["transactions"], read_stored_mart(store)
        )

    def detect_table_drift(layer: str, name: str) -> DataFrame:
        table = store.table(layer, name)
        drifted_rows = find_drift(
            expected[layer, name], table.read(), table.day_column, workspace
        )
        return drifted_rows.selectExpr(f"'{layer}' AS layer", "*")

    return reduce(
        DataFrame.union,
        run_in_parallel(
            store.spark,
            *(partial(detect_table_drift, *table_key) for table_key in expected),
        ),
    )


def replace_tables(
    store: Store, layer: str, tables: Layer, names: Collection[str]
) -> None:
    """Overwrite the named tables of a layer in parallel."""

    def replace_table(name: str) -> None:
        table = store.table(layer, name)
        table.replace(table.gather_days(tables[name]))

    run_in_parallel(store.spark, *(partial(replace_table, name) for name in names))


def update_table(
    table: StoredTable,
    source: DataFrame,
    strategy: RefreshStrategy,
    transform: Transform | None = None,
    known: SourceFacts = SourceFacts(),
) -> Increment:
    if strategy == RefreshStrategy.FULL:
        return incremental.rebuild(table, source, transform, known)
    if strategy == RefreshStrategy.CATCH_UP:
        return incremental.catch_up(table, source, transform)
    if strategy == RefreshStrategy.SYNC:
        return incremental.synchronise(table, source, transform)
    increment = incremental.extend(
        table, source, transform, known, ids_are_new=strategy == RefreshStrategy.APPEND
    )
    if increment.skipped_late_rows:
        high_water_mark = np.datetime64(increment.high_water_mark, "us")
        logger.warning(
            "Skipped %d late rows, up to %s UTC",
            increment.skipped_late_rows,
            high_water_mark,
        )
    return increment
