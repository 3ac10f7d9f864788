"""Data structures for loading a batch into the ledger: the request, the open batch and its write attempts."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import LoadMode
from tallyhouse.sources.tables import literal_table


class PlannedLoad(NamedTuple):
    """A single load within a batch. ``file_path`` and ``file_version`` are set only for file loads."""

    file_name: str
    total_rows: int
    file_path: str | None = None
    file_version: str | None = None


def build_load_plan(spark: SparkSession, loads: Sequence[PlannedLoad]) -> DataFrame:
    """Build a DataFrame of a batch's loads, each with a 1-based ``load_no`` and its row offset ``rows_before``."""
    row_offsets = accumulate((load.total_rows for load in loads), initial=0)
    rows = [
        (load_no, offset, *load)
        for load_no, (offset, load) in enumerate(zip(row_offsets, loads), start=1)
    ]
    load_schema = (
        "file_name string, total_rows bigint, file_path string, file_version string"
    )
    return literal_table(
        spark, rows, f"load_no bigint, rows_before bigint, {load_schema}"
    )


@dataclass(frozen=True)
class BatchRequest:
    """A loader's request to open a batch. ``key`` is an idempotency key that stays the same across retries.

    ``feed`` identifies the loader's source location, so that it can recover its open batches after a restart.
    """

    loader: str
    key: str
    mode: LoadMode
    source_system_id: int | None
    loads: Sequence[PlannedLoad]
    feed: str | None = None


@dataclass(frozen=True)
class Batch:
    """An open batch. Its load IDs start after ``load_id_base`` and its row IDs start after ``row_id_base``."""

    loader: str
    key: str
    mode: str
    source_system_id: int | None
    feed: str | None
    started_at: str
    plan_file: str
    load_id_base: int
    row_id_base: int
    row_id_count: int


@dataclass(frozen=True)
class BatchAttempt:
    """A single attempt to write a batch to the ledger piece named by ``piece``.

    When the attempt started, the pieces in ``seen`` were visible and all loads up to ``settled_load_id`` were closed.
    """

    batch: Batch
    piece: str
    seen: frozenset[str]
    settled_load_id: int
    began: float = field(default_factory=time.time)
