"""The four tables that the loaders share: transactions, rejected records, rule violations and the load audit.

Loads are written in batches: a group of files, or one streaming micro-batch. A batch is *opened*, which reserves its
ids and marks its loads as in progress; *written* to new directories; and *closed*, which atomically commits its rows to
all four tables. A loader that restarts before committing reopens the same batch and gets the same ids.

Loaders use optimistic concurrency control. If other batches were committed while this one was being written, the commit
checks them for duplicate transaction ids. On a conflict, the batch must be written again.

The same manifest covers the archive of closed months and the id table, so every transaction is stored exactly once and
its id is reserved for exactly as long as it is stored.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import cache, lru_cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.domain import LoadStatus
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import stored_ids
from tallyhouse.sources.batches import (
    Batch,
    BatchRequest,
    BatchAttempt,
    PlannedLoad,
    build_load_plan,
)
from tallyhouse.sources.janitor import PathCleaner
from tallyhouse.sources.manifest import ConcurrentWriteError, Manifest
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.pieces import (
    DATA_FILE,
    FileIndex,
    exclude_files,
    piece_of,
    with_data_file,
)
from tallyhouse.sources.tables import SCHEMAS, TableSource, literal_table

TRANSACTIONS = "staged_transactions"
ERRORS = "transaction_errors"
VIOLATIONS = "suspicious_transactions"
LOADS = "loading_processes"
# The transactions of closed months, partitioned by month; and the ids of all transactions, bucketed.
ARCHIVE = "archive"
IDS = "ids"

ID_COLUMNS = {
    TRANSACTIONS: "tx_id",
    ERRORS: "error_id",
    VIOLATIONS: "flag_id",
    LOADS: "load_id",
}
_ORIGIN_SCHEMA = (
    "file_name string, topic string, partition_id bigint, msg_offset bigint"
)

# New rows also have lineage columns, and 64-bit line numbers and counters.
LEDGER_SCHEMAS = {
    TRANSACTIONS: f"{SCHEMAS[TRANSACTIONS]}, line_number bigint, {_ORIGIN_SCHEMA}",
    ERRORS: SCHEMAS[ERRORS].replace(" int,", " bigint,")
    + f", outcome string, {_ORIGIN_SCHEMA}, payload string",
    VIOLATIONS: f"{SCHEMAS[VIOLATIONS]}, rule_type string, line_number bigint, {_ORIGIN_SCHEMA}, error_id bigint",
    LOADS: SCHEMAS[LOADS].replace(" int,", " bigint,")
    + ", file_path string, file_version string",
}

_SCHEMAS = LEDGER_SCHEMAS | {
    ARCHIVE: f"{LEDGER_SCHEMAS[TRANSACTIONS]}, archive_run int, piece string, month string",
    IDS: stored_ids.ID_SCHEMA,
}
_TRANSACTION_TABLES = (TRANSACTIONS, ARCHIVE)

# The virtual piece name assigned to history files.
HISTORY = "history"

_POLL_SECONDS = 0.2
# The id table is rebuilt once it has outgrown its buckets by this factor.
_MAX_BUCKET_LOAD_FACTOR = 4


class FileRewrite(NamedTuple):
    """The files to remove from a table and the rows, if any, that replace them."""

    files: Collection[str]
    rows: DataFrame | None = None


class StoredIds(NamedTuple):
    """All stored ids: those in the ``bucketed`` table, if there is one, and the ``others``."""

    others: DataFrame
    bucketed: DataFrame | None = None
    bucketed_count: int = 0
    buckets: int = 0


@dataclass
class _LedgerState:
    """The contents of the ledger's manifest.

    ``recent`` maps each piece not yet in the id table to an upper bound on its row count. ``latest_closed`` holds the
    key and first load id of each loader's last committed batch. ``right_of_way`` maps the batch that has commit
    priority to the time at which that priority expires.
    """

    last_load_id: int | None = None
    last_row_id: int | None = None
    tables: dict[str, FileIndex] = field(default_factory=dict)
    owns_history: bool = False
    replaced_history: dict[str, list[str]] = field(default_factory=dict)
    archive_folder: str | None = None
    archive_runs: int = 0
    erasures: int = 0
    id_buckets: int = 0
    id_count: int = 0
    id_version: int = 0
    recent: dict[str, int] = field(default_factory=dict)
    open: dict[str, dict] = field(default_factory=dict)
    latest_closed: dict[str, dict[str, int]] = field(default_factory=dict)
    right_of_way: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.tables = {
            table: FileIndex(**self.tables.get(table, {})) for table in _SCHEMAS
        }

    @property
    def transaction_pieces(self) -> set[str]:
        return {
            piece for table in _TRANSACTION_TABLES for piece in self.tables[table].files
        }

    def must_wait(self, key: str) -> bool:
        return any(
            holder != key and expires_at > time.time()
            for holder, expires_at in self.right_of_way.items()
        )

    def has_closed(self, loader: str, key: str) -> bool:
        return key in self.latest_closed.get(loader, {})

    def close(
        self, attempt: BatchAttempt, file_counts: Mapping[str, int], row_count: int
    ) -> None:
        del self.open[attempt.batch.key]
        for table, count in file_counts.items():
            self.tables[table] = self.tables[table].adding({attempt.piece: count})
        self.recent[attempt.piece] = row_count
        self.latest_closed[attempt.batch.loader] = {
            attempt.batch.key: attempt.batch.load_id_base + 1
        }
        self.right_of_way = {}

    def swap(
        self,
        written: Mapping[str, Mapping[str, int]],
        replaced: Mapping[str, Collection[str]],
    ) -> None:
        for table, files in replaced.items():
            history_files = {file for file in files if piece_of(file) == HISTORY}
            ledger_files = set(files) - history_files
            excluded_files = self.replaced_history.setdefault(table, [])
            is_stale = (
                history_files
                and self.owns_history
                or not history_files.isdisjoint(excluded_files)
            )
            if is_stale or not self.tables[table].has_files(ledger_files):
                raise ConcurrentWriteError(
                    f"Another job has rewritten files of {table}"
                )
            excluded_files += history_files
            self.tables[table] = self.tables[table].adding(
                written.get(table, {}), replacing=ledger_files
            )
        # Rows not yet in the id table must stay in ``recent`` when they are rewritten to a new piece.
        if any(
            piece_of(file) in self.recent
            for table in _TRANSACTION_TABLES
            for file in replaced.get(table, ())
        ):
            moved_count = sum(
                self.recent.pop(piece)
                for piece in self.recent.keys() - self.transaction_pieces
            )
            self.recent |= {
                piece: moved_count
                for table in _TRANSACTION_TABLES
                for piece in written.get(table, ())
            }


class Ledger:
    """The loaders' tables under ``folder``, layered over the rows in ``history``, which are read in place."""

    def __init__(self, folder: SharedPath, history: TableSource, janitor: PathCleaner):
        self.spark = folder.spark
        self.janitor = janitor
        self._folder = folder
        self._manifest = Manifest(folder / "_manifest", janitor)
        # These tables rarely or never change, so avoid listing their files again for every micro-batch.
        self._history = cache(partial(_read_history_parts, history))
        self._read_ids = lru_cache(maxsize=1)(stored_ids.read_ids)

    def read(self, table: str, *, located: bool = False) -> DataFrame:
        """Read a full table: history, committed batches and archive. The audit table includes in-progress loads."""
        return self._read(table, self._state()[1], located)

    def located(self, table: str) -> DataFrame:
        """Return the rows that :meth:`rewrite` can change, with ``data_file``. The archive is a separate table here."""
        return _union(self._parts(table, self._state()[1], located=True))

    def added(self, table: str) -> DataFrame:
        """Return the rows stored in the ledger itself, excluding history that is read in place."""
        return self._own(table, self._state()[1])

    def read_pieces(self, table: str, pieces: Iterable[str]) -> DataFrame:
        """Read the given pieces as originally written. Their files must still exist."""
        paths = [str(self._folder / table / piece) for piece in pieces]
        schema = LEDGER_SCHEMAS[table]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else literal_table(self.spark, [], schema)
        )

    def data_files(self, table: str) -> DataFrame:
        """Return ``data_file, bytes`` for a table's active files in the ledger itself."""
        state = self._state()[1]
        if not (
            paths := [
                str(self._home(table, state) / piece)
                for piece in state.tables[table].files
            ]
        ):
            return literal_table(self.spark, [], f"{DATA_FILE} string, bytes bigint")
        files = with_data_file(
            self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True),
            _path_depth(table),
        )
        return exclude_files(files, state.tables[table].replaced).selectExpr(
            DATA_FILE, "length AS bytes"
        )

    def stored_ids(self, session: SparkSession | None = None) -> StoredIds:
        """Return all stored transaction ids. The bucketed table is read through ``session`` if one is given."""
        state = self._state()[1]
        if not state.id_buckets:
            return StoredIds(self._read(TRANSACTIONS, state).select("transaction_id"))
        recent_ids = self._transactions_in(state.recent, state).select("transaction_id")
        return StoredIds(
            recent_ids,
            self._own(IDS, state, session=session),
            state.id_count,
            state.id_buckets,
        )

    @property
    def id_version(self) -> int:
        """The version of the id table, or 0 if it does not exist."""
        state = self._state()[1]
        return state.id_version if state.id_buckets else 0

    @property
    def erasure_count(self) -> int:
        return self._state()[1].erasures

    def recent_batch_sizes(self) -> list[int]:
        """Return an upper bound on the row count of each batch committed since the last id table update."""
        return list(self._state()[1].recent.values())

    def replaced_history(self, table: str) -> list[str]:
        """Return the table-relative paths of superseded history files. An empty string means the whole table."""
        state = self._state()[1]
        files = (
            [HISTORY]
            if state.owns_history and self._history(table, False)
            else state.replaced_history.get(table)
        )
        return [file.removeprefix(HISTORY) for file in files or ()]

    def latest_closed(self, loader: str) -> Mapping[str, int]:
        """Return the key and first load id of the loader's latest committed batch, if any."""
        return self._state()[1].latest_closed.get(loader, {})

    def open_batches(self) -> list[Batch]:
        """Return the in-progress or interrupted batches, oldest first."""
        return [Batch(**batch) for batch in self._state()[1].open.values()]

    def planned_loads(self, batch: Batch) -> list[PlannedLoad]:
        return [
            PlannedLoad(*load)
            for load in json.loads(
                (self._folder / "plans" / batch.plan_file).read_text()
            )
        ]

    def opened_loads(self, batch: Batch) -> DataFrame:
        """Return the batch's planned loads as in-progress audit records."""
        source_system = (
            "NULL" if batch.source_system_id is None else batch.source_system_id
        )
        return build_load_plan(self.spark, self.planned_loads(batch)).selectExpr(
            "* EXCEPT (load_no, rows_before)",
            f"load_no + {batch.load_id_base}L AS load_id",
            f"bigint({source_system}) AS source_system_id",
            f"'{batch.mode}' AS load_mode",
            f"TIMESTAMP '{batch.started_at}' AS start_time",
            f"'{LoadStatus.IN_PROGRESS}' AS process_status",
        )

    def open(self, request: BatchRequest, ids_per_record: int) -> Batch:
        """Open a batch and reserve its ids, or resume it if it is already open."""
        plan_path = self.janitor.new_path(self._folder / "plans", "{}.json")
        key = request.key
        batch_fields = (
            request.loader,
            key,
            request.mode,
            request.source_system_id,
            request.feed,
        )
        make_batch = partial(
            Batch, *batch_fields, datetime.now(UTC).isoformat(), plan_path.name
        )
        plan_path.write_text(json.dumps(request.loads))
        row_id_count = sum(load.total_rows for load in request.loads) * ids_per_record
        while True:
            version, state = self._state()
            if state.has_closed(request.loader, key):
                raise ConcurrentWriteError(
                    f"Batch {key} has just been loaded by another job"
                )
            load_id, row_id = self._last_ids(state)
            batch = make_batch(load_id, row_id, row_id_count)
            if key in state.open:
                existing_batch = Batch(**state.open[key])
                if existing_batch.row_id_count >= row_id_count:
                    self.janitor.release([plan_path])
                    return existing_batch
                # Rules were added since the first attempt: keep the load ids, but reserve a larger row id range.
                batch = replace(
                    existing_batch, row_id_base=row_id, row_id_count=row_id_count
                )
            state.open[key] = asdict(batch)
            state.last_load_id = max(load_id, batch.load_id_base + len(request.loads))
            state.last_row_id = row_id + row_id_count
            if self._manifest.write(asdict(state), replacing=version):
                return batch

    def draft(self, batch: Batch) -> BatchAttempt:
        """Start a write attempt for a batch. Call this before reading the stored transactions."""
        state = self._state()[1]
        settled_load_id = min(
            open_batch["load_id_base"]
            for open_batch in (asdict(batch), *state.open.values())
        )
        return BatchAttempt(
            batch,
            uuid.uuid4().hex,
            frozenset(state.transaction_pieces),
            settled_load_id,
        )

    def write(self, attempt: BatchAttempt, table: str, df: DataFrame) -> int:
        """Write an attempt's rows for one table and return the row count."""
        observation = Observation()
        path = self.janitor.own(self._folder / table / attempt.piece)
        df.observe(observation, expr("count(*) AS rows")).write.parquet(str(path))
        return observation.get["rows"]

    def close(self, attempt: BatchAttempt) -> bool:
        """Commit an attempt. Return False if another loader has since stored any of its transaction ids.

        A loader that detects a concurrent commit claims commit priority for a limited time. Otherwise, frequent
        micro-batches could starve a large file load. Priority only affects which loader waits, never what is stored.
        """
        key = attempt.batch.key
        checked_pieces = set(attempt.seen)
        paths = {
            table: self._folder / table / attempt.piece for table in LEDGER_SCHEMAS
        }
        while True:
            version, state = self._state()
            if state.has_closed(attempt.batch.loader, key):
                # Another instance of the same job has already committed this batch.
                return True
            if state.open.get(key, {}).get("plan_file") != attempt.batch.plan_file:
                raise ConcurrentWriteError(f"Batch {key} is no longer open")
            if state.must_wait(key):
                time.sleep(_POLL_SECONDS)
            elif concurrent_pieces := state.transaction_pieces - checked_pieces:
                # Hold priority long enough to check for conflicts and, if necessary, rewrite the batch.
                state.right_of_way = {
                    key: time.time() + 3 * (time.time() - attempt.began)
                }
                if not self._manifest.write(asdict(state), replacing=version):
                    continue
                if self._share_an_id(
                    attempt, self._transactions_in(concurrent_pieces, state)
                ):
                    self.janitor.release(paths.values())
                    return False
                checked_pieces |= concurrent_pieces
            else:
                row_count = sum(
                    load.total_rows for load in self.planned_loads(attempt.batch)
                )
                state.close(
                    attempt,
                    {table: path.count("*.parquet") for table, path in paths.items()},
                    row_count,
                )
                if self._manifest.write(asdict(state), replacing=version):
                    self.janitor.release(
                        [self._folder / "plans" / attempt.batch.plan_file]
                    )
                    return True

    def give_up(self, batch: Batch) -> None:
        """Abort an unfinished batch. Its loads are audited as rejected, and its files can be loaded again."""
        audit_columns = {
            "process_status": lit(LoadStatus.REJECTED.value),
            "end_time": current_timestamp(),
            "approved_rows": lit(0),
            "rejected_rows": col("total_rows"),
            "suspicious_cases": lit(-1),
        }
        loads = self.opened_loads(batch).drop("file_version").withColumns(audit_columns)
        piece = self._write_piece(LOADS, loads.coalesce(1), self._state()[1])

        def abort_batch(state: _LedgerState) -> None:
            if state.open.get(batch.key, {}).get("plan_file") == batch.plan_file:
                del state.open[batch.key]
                state.tables[LOADS] = state.tables[LOADS].adding(piece)

        self._update(abort_batch)
        self.janitor.release([self._folder / "plans" / batch.plan_file])

    def rewrite(
        self,
        changes: Mapping[str, FileRewrite],
        *,
        id_version: int | None = None,
        erasure: int = 0,
    ) -> None:
        """Atomically replace ledger or history files across tables, preserving concurrently committed batches.

        A job that frees ids passes the ``id_version`` it read before looking them up in the id table. A user erasure
        passes its sequence number as ``erasure``; each number can be committed only once.
        """
        written = self._write_pieces(
            {table: df for table, (_, df) in changes.items() if df is not None}
        )

        def apply_rewrite(state: _LedgerState) -> None:
            if id_version is not None:
                if state.id_buckets and state.id_version != id_version:
                    raise ConcurrentWriteError(
                        "Another job has changed the table of ids"
                    )
                state.id_version += 1
            if erasure:
                if erasure <= state.erasures:
                    raise ConcurrentWriteError("Another user is being erased")
                state.erasures = erasure
            state.swap(
                written, {table: change.files for table, change in changes.items()}
            )

        try:
            self._update(apply_rewrite)
        except ConcurrentWriteError:
            current = self._state()[1]
            self.janitor.release(
                self._home(table, current) / name
                for table in written
                for name in written[table]
            )
            raise

    def begin_archiving(self, folder: object | None) -> int:
        """Register an archive run and return its number. The first run permanently sets the archive location."""
        archive_path = folder and SharedPath(self.spark, folder).absolute()

        def register_run(state: _LedgerState) -> None:
            if state.archive_runs and archive_path not in (None, state.archive_folder):
                raise ValueError(
                    f"The archive is in {self._home(ARCHIVE, state)}, not in {folder}"
                )
            state.archive_folder, state.archive_runs = (
                state.archive_folder or archive_path,
                state.archive_runs + 1,
            )

        return self._update(register_run).archive_runs

    def adopt_history(self) -> None:
        """Copy the history into the ledger once, so the source is no longer needed. The source is not modified."""
        if (snapshot := self._state()[1]).owns_history:
            return
        written = self._write_pieces(
            {
                table: df
                for table in LEDGER_SCHEMAS
                for df in self._inherited(table, snapshot)
            }
        )

        def register_history(state: _LedgerState) -> None:
            if (state.owns_history, state.replaced_history) != (
                False,
                snapshot.replaced_history,
            ):
                raise ConcurrentWriteError("Another job has changed the history")
            state.tables |= {
                table: state.tables[table].adding(piece)
                for table, piece in written.items()
            }
            state.owns_history = True

        self._update(register_history)

    def update_id_table(self, *, anew: bool = False) -> None:
        """Append recent batches to the id table. Rebuild it if it is missing, needs more buckets or ``anew`` is set."""
        snapshot = self._state()[1]
        id_count = snapshot.id_count + sum(snapshot.recent.values())
        if (
            is_rebuild := anew
            or stored_ids.bucket_count(id_count)
            > _MAX_BUCKET_LOAD_FACTOR * snapshot.id_buckets
        ):
            ids = self._read(TRANSACTIONS, snapshot)
            snapshot.id_buckets = stored_ids.bucket_count(id_count := ids.count())
        elif snapshot.recent:
            ids = self._transactions_in(snapshot.recent, snapshot)
        else:
            return
        # Also compute the maximum ids, so the first batch does not have to scan the history for them.
        jobs = partial(self._write_piece, IDS, ids, snapshot), partial(
            self._last_ids, snapshot
        )
        piece, max_ids = run_in_parallel(self.spark, *jobs)

        def register_ids(state: _LedgerState) -> None:
            if state.last_load_id is None:
                state.last_load_id, state.last_row_id = max_ids
            if state.id_version == snapshot.id_version:
                state.tables[IDS] = (
                    FileIndex() if is_rebuild else state.tables[IDS]
                ).adding(piece)
                state.id_buckets, state.id_count, state.id_version = (
                    snapshot.id_buckets,
                    id_count,
                    snapshot.id_version + 1,
                )
                state.recent = {
                    name: size
                    for name, size in state.recent.items()
                    if name not in snapshot.recent
                }

        uncommitted_pieces = (
            piece.keys() - self._update(register_ids).tables[IDS].files.keys()
        )
        self.janitor.release(self._folder / IDS / name for name in uncommitted_pieces)

    def unused_paths(self) -> list[SharedPath]:
        """List paths not needed by new readers or a restart: replaced, superseded, abandoned or still being written."""
        state = self._state()[1]
        plans = {batch["plan_file"] for batch in state.open.values()}
        unused = [
            self._folder / "plans" / name
            for name in (self._folder / "plans").names()
            if name not in plans
        ]
        for table, index in state.tables.items():
            table_dir = self._home(table, state)
            # The archive directory may also contain unrelated files.
            entries = [
                name
                for name in table_dir.names()
                if table != ARCHIVE or name.startswith("piece=")
            ]
            unused += [
                table_dir / name
                for name in (*entries, *index.replaced)
                if name not in index.files
            ]
        return [*filter(SharedPath.exists, unused), *self._manifest.unused_paths()]

    def _state(self) -> tuple[int, _LedgerState]:
        version, content = self._manifest.read()
        return version, _LedgerState(**content)

    def _update(self, apply_change: Callable[[_LedgerState], None]) -> _LedgerState:
        """Commit a state change, retrying against the latest state whenever another job commits first."""
        while True:
            version, state = self._state()
            previous = dict(state.tables)
            apply_change(state)
            if self._manifest.write(asdict(state), replacing=version):
                break
        for table, index in state.tables.items():
            self.janitor.release(
                self._home(table, state) / name
                for name in index.given_up_since(previous[table])
            )
        return state

    def _home(self, table: str, state: _LedgerState) -> SharedPath:
        is_external = table == ARCHIVE and state.archive_folder
        return (
            SharedPath(self.spark, state.archive_folder)
            if is_external
            else self._folder / table
        )

    def _read(
        self, table: str, state: _LedgerState, located: bool = False
    ) -> DataFrame:
        parts = self._parts(table, state, located)
        if table == TRANSACTIONS and state.tables[ARCHIVE].files:
            parts.append(
                self._own(ARCHIVE, state, located).drop("archive_run", "month")
            )
        if table == LOADS:
            parts.extend(
                self.opened_loads(Batch(**batch)).drop("total_rows")
                for batch in state.open.values()
            )
        return _union(parts)

    def _parts(self, table: str, state: _LedgerState, located: bool) -> list[DataFrame]:
        parts = self._inherited(table, state, located)
        return (
            [*parts, self._own(table, state, located)]
            if state.tables[table].files or not parts
            else parts
        )

    def _inherited(
        self, table: str, state: _LedgerState, located: bool = False
    ) -> list[DataFrame]:
        if state.owns_history or table not in LEDGER_SCHEMAS:
            return []
        if not (replaced := state.replaced_history.get(table)):
            return list(self._history(table, located))
        active_parts = [
            exclude_files(df, replaced) for df in self._history(table, True)
        ]
        return active_parts if located else [df.drop(DATA_FILE) for df in active_parts]

    def _own(
        self,
        table: str,
        state: _LedgerState,
        located: bool = False,
        only: Collection[str] | None = None,
        session: SparkSession | None = None,
    ) -> DataFrame:
        root = self._home(table, state)
        index = state.tables[table]
        if not (
            names := tuple(name for name in index.files if only is None or name in only)
        ):
            df = literal_table(self.spark, [], f"{_SCHEMAS[table]}, {DATA_FILE} string")
        else:
            if table == IDS:
                df = self._read_ids(
                    session or self.spark, root.absolute(), names, state.id_buckets
                )
            else:
                options = {"basePath": str(root)} if table == ARCHIVE else {}
                df = self.spark.read.load(
                    [str(root / name) for name in names],
                    "parquet",
                    _SCHEMAS[table],
                    **options,
                )
            if located or index.replaced:
                df = exclude_files(
                    with_data_file(df, _path_depth(table)), index.replaced
                )
        return df.drop("piece") if located else df.drop("piece", DATA_FILE)

    def _transactions_in(
        self, pieces: Collection[str], state: _LedgerState
    ) -> DataFrame:
        tables = _TRANSACTION_TABLES if state.tables[ARCHIVE].files else [TRANSACTIONS]
        return _union(
            self._own(table, state, only=pieces).select("transaction_id", "load_id")
            for table in tables
        )

    def _write_pieces(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> dict[str, dict[str, int]]:
        state = self._state()[1]
        writes = (
            partial(self._write_piece, table, df, state)
            for table, df in dfs_by_table.items()
        )
        return dict(zip(dfs_by_table, run_in_parallel(self.spark, *writes)))

    def _write_piece(
        self, table: str, df: DataFrame, state: _LedgerState
    ) -> dict[str, int]:
        """Write an uncommitted piece and return its name mapped to its file count."""
        path = self.janitor.new_path(
            self._home(table, state), "piece={}" if table == ARCHIVE else "{}"
        )
        if table == IDS:
            stored_ids.write_ids(df, path, state.id_buckets)
        else:
            conformed = df.to(StructType.fromDDL(_SCHEMAS[table])).drop("piece")
            conformed.write.parquet(
                str(path), partitionBy="month" if table == ARCHIVE else None
            )
        return {
            path.name: path.count(
                "month=*/*.parquet" if table == ARCHIVE else "*.parquet"
            )
        }

    def _last_ids(self, state: _LedgerState) -> tuple[int, int]:
        """Return the maximum load id and row id. Only the first job has to scan the history for them."""
        if state.last_load_id is not None:
            return state.last_load_id, state.last_row_id
        ids = [
            self.read(table).selectExpr("load_id", f"{column} AS id")
            for table, column in ID_COLUMNS.items()
        ]
        max_ids = reduce(DataFrame.union, ids).selectExpr(
            "greatest(max(load_id), 0)", "greatest(max(id), 0)"
        )
        return tuple(max_ids.first())

    def _share_an_id(self, attempt: BatchAttempt, concurrent_df: DataFrame) -> bool:
        """Check whether the attempt shares a transaction id with concurrently committed rows.

        A compacted piece holds mostly old loads, which the attempt has already checked and the scan can skip.
        """
        unchecked_df = concurrent_df.filter(col("load_id") > attempt.settled_load_id)
        duplicates_df = self.read_pieces(TRANSACTIONS, [attempt.piece]).join(
            unchecked_df, "transaction_id"
        )
        return not duplicates_df.select(lit(1)).isEmpty()


def _read_history_parts(
    history: TableSource, table: str, located: bool
) -> list[DataFrame]:
    """Read a history table if it exists. A table not backed by files, such as a database table, counts as one file."""
    if table not in history:
        return []
    if not located:
        return [history[table]]
    df = (
        history.located(table)
        if hasattr(history, "located")
        else history[table].withColumn(DATA_FILE, lit(""))
    )
    return [
        df.withColumn(
            DATA_FILE, expr(f"concat_ws('/', '{HISTORY}', nullif({DATA_FILE}, ''))")
        )
    ]


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _path_depth(table: str) -> int:
    """Return the number of path components in ``data_file``: piece, month partition (archive only) and file name."""
    return 3 if table == ARCHIVE else 2
