"""Intermediate tables, materialized in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.sources.paths import SharedPath

# Session config key that holds the directory of the innermost scratch scope.
_SCOPE_SETTING = "spark.tallyhouse.scratchScope"


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


class Workspace(SharedPath):
    """A new, uniquely named directory for one job's intermediate tables.

    Materializing a DataFrame truncates its lineage, enables column pruning in later passes, and gives the optimizer
    its actual size. A saved table is therefore broadcast only when it really is small. Otherwise it is a direct input
    to a shuffle join, the plan shape that adaptive query execution needs to split a skewed key.

    The directory is deleted on exit from a ``with`` block or a :func:`scratch_scope`, or else on application shutdown.
    A ``lasting`` workspace is created outside any scratch scope.

    Scans cannot split a row group. A small ``row_group_bytes`` lets many tasks read one task's output in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        lasting: bool = False,
        row_group_bytes: int | None = None,
    ):
        scope = "" if lasting else spark.conf.get(_SCOPE_SETTING, "")
        super().__init__(
            spark,
            SharedPath(spark, scope or checkpoint_folder(spark))
            / f"tallyhouse-{uuid.uuid4().hex}",
        )
        self._write_options = (
            {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        )
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()
        self._file_system.cancelDeleteOnExit(self._path)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads them back."""
        path = str(self / uuid.uuid4().hex)
        rows.write.options(**self._write_options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return saved_df, observation.get

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``rows`` and count them in the same pass."""
        saved_df, metrics = self.save_measured(rows, count=expr("count(*)"))
        return saved_df, metrics["count"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables that the session created inside the block.

    This stops long-running sessions from accumulating data. Results read those tables lazily, so write or collect them
    inside the block.
    """
    outer_scope = spark.conf.get(_SCOPE_SETTING, "")
    with Workspace(spark) as workspace:
        spark.conf.set(_SCOPE_SETTING, str(workspace))
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_SETTING, outer_scope)
