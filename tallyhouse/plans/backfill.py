"""Replays past incremental refreshes to show what each run loaded and which late-arriving transactions it missed.

Each run sees the transactions from loads that started before its run time. Runs are numbered from 1, and an extra
final run sees all transactions.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    struct,
    timestamp_micros,
    when,
)

from tallyhouse.operators.incremental import Increment, SourceFacts, catch_up
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.refresh import RefreshStrategy, build_mart, update_table
from tallyhouse.plans.warehouse import (
    derive_warehouse,
    read_stored_warehouse,
    to_warehouse_transactions,
)
from tallyhouse.sources.store import WAREHOUSE, Store
from tallyhouse.sources.workspace import Workspace

DEFAULT_RUN_TIMES = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC))


def run_warehouse_backfill(
    store: Store, run_times: Sequence[datetime]
) -> Iterator[Increment]:
    """Load warehouse transactions one run at a time, tagging each row with the ``run_no`` that loaded it."""
    table = store.table(WAREHOUSE, "transactions")
    source_df = to_warehouse_transactions(store["staged_transactions"])
    last_run = len(run_times) + 1
    min_unseen_exprs = (
        f"min(if(first_seen_run > {run_no}, load_id, NULL))"
        for run_no in range(1, last_run + 1)
    )
    first_open = array(
        *(
            expr(f"coalesce({min_unseen}, max(load_id) + 1)")
            for min_unseen in min_unseen_exprs
        )
    )
    loads_df = _assign_loads_to_runs(store, source_df, run_times)
    loads_df, metrics = Workspace(store.spark).save_measured(
        loads_df, count=count("*"), first_open=first_open
    )
    for run_no, first_open_load in enumerate(metrics["first_open"], start=1):
        df = source_df
        if run_no < last_run:
            started_loads_df = loads_df.filter(col("first_seen_run") <= run_no)
            df = salted_join(
                df, started_loads_df, "load_id", "tx_id", table_rows=metrics["count"]
            ).select(df.columns)
        facts = SourceFacts(first_open_load=first_open_load)
        yield update_table(
            table,
            df.withColumn("run_no", lit(run_no)),
            RefreshStrategy.INCREMENTAL,
            known=facts,
        )


def run_mart_backfill(
    store: Store,
    run_times: Sequence[datetime],
    as_of: datetime,
    currencies_by_run: Sequence[DataFrame],
) -> Iterator[Increment]:
    """Build the mart after each warehouse run, using that run's snapshot of the currencies."""
    for _, currencies_df in zip(
        run_warehouse_backfill(store, run_times), currencies_by_run, strict=True
    ):
        derived_tables = derive_warehouse(store).replacing(currencies=currencies_df)
        master_data = {
            name: derived_tables[name]
            for name in derived_tables.keys() - {"transactions"}
        }
        warehouse = read_stored_warehouse(store).replacing(**master_data)
        yield build_mart(store, warehouse, as_of, carried=["run_no"])


def recover_late_rows(store: Store, run_times: Sequence[datetime]) -> DataFrame:
    """Run the backfill followed by a catch-up, and return the late-arriving rows that the catch-up added.

    Each row includes the first run that skipped it and that run's high-water mark.
    """
    watermarks = [
        lit(run.high_water_mark).cast("bigint")
        for run in run_warehouse_backfill(store, run_times)
    ]
    catch_up_run = len(watermarks) + 1
    table = store.table(WAREHOUSE, "transactions")
    catch_up(
        table,
        to_warehouse_transactions(store["staged_transactions"]).withColumn(
            "run_no", lit(catch_up_run)
        ),
    )

    recovered_df = table.read().filter(col("run_no") == catch_up_run)
    loads_df, load_count = Workspace(store.spark).save_counted(
        _assign_loads_to_runs(store, recovered_df, run_times)
    )
    # Manually entered rows have a null load_id. Wrap it in a struct so it is joined and salted like any other key.
    recovered_df, loads_df = (
        df.withColumn("load", struct("load_id")) for df in (recovered_df, loads_df)
    )
    return (
        salted_join(
            recovered_df,
            loads_df.drop("load_id"),
            "load",
            "tx_id",
            table_rows=load_count,
        )
        .withColumn(
            "high_water_mark",
            timestamp_micros(element_at(array(*watermarks), col("first_seen_run"))),
        )
        .select(
            "transaction_id",
            "transaction_datetime",
            "amount",
            "load_id",
            "first_seen_run",
            "high_water_mark",
        )
    )


def _assign_loads_to_runs(
    store: Store, transactions_df: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Return ``load_id, first_seen_run`` for each load id in the input, even if missing from ``loading_processes``."""
    loads_df = (
        transactions_df.select("load_id")
        .distinct()
        .join(store["loading_processes"], "load_id", "left")
    )
    eligible_runs = (
        when(col("start_time") < time, run_no)
        for run_no, time in enumerate(run_times, start=1)
    )
    return loads_df.select(
        "load_id",
        coalesce(*eligible_runs, lit(len(run_times) + 1)).alias("first_seen_run"),
    )
