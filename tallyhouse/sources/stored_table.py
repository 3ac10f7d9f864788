"""Parquet tables with atomic commits, used for the master data, the warehouse, the mart and the live totals."""

from collections.abc import Collection, Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tallyhouse.sources.janitor import PathCleaner
from tallyhouse.sources.manifest import ConcurrentWriteError, Manifest
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.pieces import (
    DATA_FILE,
    FileIndex,
    exclude_files,
    with_data_file,
)
from tallyhouse.sources.tables import literal_table

# Parquet writes an id Bloom filter per row group, using the smallest sufficient of 12 candidate sizes up to 4 MiB.
# A merge probes hundreds of ids and reads the row group on any hit, so the default 1% false positive rate is too high.
_ID_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#transaction_id": "true",
    "parquet.bloom.filter.fpp#transaction_id": "0.0001",
    "parquet.bloom.filter.candidates.number#transaction_id": 12,
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": 2**22,
}
_MAX_TIMESTAMP_SQL = "unix_micros(max(transaction_datetime))"


class StoredTable:
    """A snapshot of a table taken when it is opened, plus any changes committed through this instance.

    Transaction tables set ``day_column``. Their rows are written sorted by day and id, so filters on either column can
    skip data using Parquet statistics and Bloom filters. The row count and latest ``transaction_datetime`` are
    maintained incrementally across commits, from metrics observed during each write.
    """

    def __init__(
        self,
        folder: SharedPath,
        day_column: str | None = None,
        janitor: PathCleaner | None = None,
    ):
        self.folder = folder
        self._day_column = day_column
        self._janitor = janitor or PathCleaner()
        self._manifest = Manifest(folder / "_manifest", self._janitor)
        self._version, self._state = self._manifest.read()

    @property
    def exists(self) -> bool:
        return self._version > 0

    @property
    def day_column(self) -> str | None:
        return self._day_column

    @property
    def row_count(self) -> int:
        return self._state.get("rows", 0)

    @property
    def latest_micros(self) -> int | None:
        """The latest transaction time, in epoch microseconds because valid times can exceed Python's datetime range."""
        return self._state.get("latest")

    @property
    def notes(self) -> Mapping[str, Any]:
        """Custom metadata that the writer committed with the data, such as the last flush applied."""
        return self._state.get("notes", {})

    @property
    def piece_count(self) -> int:
        return len(self._pieces.files)

    def read(self) -> DataFrame:
        return self.located().drop(DATA_FILE) if self._pieces.replaced else self._scan()

    def located(self) -> DataFrame:
        """Read the table with a ``data_file`` column identifying each row's source file."""
        if not self._pieces.files:
            return self._scan().withColumn(DATA_FILE, lit(""))
        return exclude_files(with_data_file(self._scan()), self._pieces.replaced)

    def gather_days(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by day, so each day is written to few files while skewed days are split across tasks.

        Not needed for rows read directly from another transaction table.
        """
        day_col = self._day_column
        return (
            rows.hint("rebalance", day_col).sortWithinPartitions(
                day_col, "transaction_id"
            )
            if day_col
            else rows
        )

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the table with ``rows`` and its custom metadata with ``notes``. Return the row count."""
        new_files, row_count, max_ts = self._write(rows)
        self._publish(
            FileIndex(new_files),
            schema=rows.schema.jsonValue(),
            rows=row_count,
            latest=max_ts,
            notes=notes,
        )
        return row_count

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append ``rows`` and return the number of rows written."""
        if not self.exists:
            return self.replace(rows, **notes)
        new_files, row_count, max_ts = self._write(rows)
        stats = {
            "rows": self.row_count + row_count,
            "latest": _max_timestamp(max_ts, self.latest_micros),
        }
        self._publish(
            self._pieces.adding(new_files), notes={**self.notes, **notes}, **stats
        )
        return row_count

    def swap(
        self,
        files: Collection[str],
        rows: DataFrame,
        row_delta: int,
        max_removed_ts: int | None = None,
    ) -> None:
        """Atomically replace the contents of ``files`` with ``rows``, adjusting the row count by ``row_delta``.

        ``max_removed_ts`` is the latest timestamp among the removed rows. The table is rescanned for a new maximum only
        if that was its latest timestamp, and then only for timestamps later than those just written.
        """
        new_files, _, max_ts = self._write(rows)
        file_index = self._pieces.adding(new_files, replacing=files)
        if (
            max_removed_ts != self.latest_micros
            or _max_timestamp(max_ts, max_removed_ts) == max_ts
        ):
            max_ts = _max_timestamp(max_ts, self.latest_micros)
        else:
            is_newer = (
                "true"
                if max_ts is None
                else f"transaction_datetime > timestamp_micros({max_ts})"
            )
            max_ts = _max_timestamp(
                max_ts,
                exclude_files(self.located(), files)
                .filter(is_newer)
                .selectExpr(_MAX_TIMESTAMP_SQL)
                .first()[0],
            )
        self._publish(file_index, rows=self.row_count + row_delta, latest=max_ts)

    def note(self, **notes: Any) -> None:
        """Commit the given metadata entries, leaving the data and all other entries unchanged."""
        self._publish(self._pieces, notes={**self.notes, **notes})

    def clear(self, **notes: Any) -> None:
        """Truncate the table and update the given metadata entries in a single commit."""
        self._publish(FileIndex(), rows=0, latest=None, notes={**self.notes, **notes})

    def unused_paths(self) -> list[SharedPath]:
        """List the paths this table version does not reference: superseded, orphaned or still being written."""
        in_use = {*self._pieces.files, "_manifest"}
        unused = (
            self.folder / name
            for name in (*self.folder.names(), *self._pieces.replaced)
            if name not in in_use
        )
        return [*filter(SharedPath.exists, unused), *self._manifest.unused_paths()]

    @property
    def _pieces(self) -> FileIndex:
        return FileIndex(**self._state.get("pieces", {}))

    def _scan(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        spark = self.folder.spark
        schema = StructType.fromJson(self._state["schema"])
        paths = [str(self.folder / data_dir) for data_dir in self._pieces.files]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else literal_table(spark, [], schema)
        )

    def _write(self, rows: DataFrame) -> tuple[dict[str, int], int, int | None]:
        """Write a new data directory. Return ``{name: file count}`` (empty if no rows), row count and max timestamp."""
        observation = Observation()
        path = self._janitor.new_path(self.folder)
        max_ts_sql, options = (
            (_MAX_TIMESTAMP_SQL, _ID_FILTER_OPTIONS)
            if self._day_column
            else ("bigint(NULL)", {})
        )
        observed_df = rows.observe(
            observation, expr("count(*) AS rows"), expr(f"{max_ts_sql} AS latest")
        )
        try:
            observed_df.write.options(**options).parquet(str(path))
        except Exception:
            self._janitor.release([path])
            raise
        if not (metrics := observation.get)["rows"]:
            self._janitor.release([path])
            return {}, 0, None
        return {path.name: path.count("*.parquet")}, metrics["rows"], metrics["latest"]

    def _publish(self, pieces: FileIndex, **changes: Any) -> None:
        state = {**self._state, "pieces": asdict(pieces), **changes}
        previous_index = self._pieces
        if not self._manifest.write(state, replacing=self._version):
            self._janitor.release(
                self.folder / name
                for name in pieces.files.keys() - previous_index.files.keys()
            )
            raise ConcurrentWriteError(f"Another job has changed {self.folder}")
        self._version, self._state = self._version + 1, state
        self._janitor.release(
            self.folder / name for name in pieces.given_up_since(previous_index)
        )


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
