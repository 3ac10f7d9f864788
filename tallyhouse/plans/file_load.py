"""Loads transaction files. Each file is one audited load, but a batch of files is processed in a single pass."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.domain import LoadMode, SourceSystem
from tallyhouse.operators.ranking import SortedTable, SumOf
from tallyhouse.operators.rules import BUILT_IN_TYPES, RuleType, load_rules
from tallyhouse.operators.validation import validate
from tallyhouse.plans.intake import BatchIngestion
from tallyhouse.sources.batches import Batch, BatchRequest, PlannedLoad, build_load_plan
from tallyhouse.sources.csv_files import parse_records
from tallyhouse.sources.feeds import RECORD_COUNT, Feed, FeedFile, open_feed
from tallyhouse.sources.ledger import LOADS, Ledger
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import Workspace

logger = logging.getLogger(__name__)

FILE_MODES = (LoadMode.LOAD_VALID, LoadMode.ALL_OR_NOTHING)
FILES_PER_BATCH = 10_000
# Recent batches are scanned for duplicates until either limit is reached. Their ids are then merged into the id table.
MAX_RECENT_BATCHES = 16
MAX_RECENT_RECORDS = 10_000_000
# Spark packs the largest files into the same tasks. Staging their lines in small row groups lets all cores parse them.
ROW_GROUP_BYTES = 2**22

_FILE_SCHEMA = "file_name string, file_path string, file_version string"


def load_files(
    store: Store,
    path: object,
    mode: str = LoadMode.LOAD_VALID,
    *,
    source_system_id: int = SourceSystem.FILES,
    files_per_batch: int = FILES_PER_BATCH,
    reload: bool = False,
    rule_types: Mapping[str, RuleType] = BUILT_IN_TYPES,
) -> DataFrame:
    """Load the new and changed CSV files at ``path`` in file name order.

    The default mode stores a file's valid records and logs the rejected ones. In ``all_or_nothing`` mode one bad record
    rejects the file. A file is identified by its path, size and modification time. A version that was already loaded or
    rejected is skipped unless ``reload`` is set, so an interrupted job can safely be rerun. The rerun first finishes
    the batch that was left open. ``files_per_batch`` limits how much work an interruption can lose.

    Returns a row for each file: the ``file_action`` is ``loaded``, with the new audit record, or ``skipped``.
    """
    spark = store.spark
    skipped_path = Workspace(store.spark) / "skipped"

    def record_skipped_files(files: Sequence[FeedFile]) -> None:
        logger.info(
            "Skipping %d unchanged files, from %s on", len(files), files[0].path
        )
        literal_table(spark, (file[:3] for file in files), _FILE_SCHEMA).coalesce(
            1
        ).write.parquet(str(skipped_path), mode="append")

    options = {
        "source_system_id": source_system_id,
        "files_per_batch": files_per_batch,
        "rule_types": rule_types,
    }
    batches = open_batches(
        store, path, mode, reload=reload, on_skipped=record_skipped_files, **options
    )
    loads = store.ledger.read_pieces(
        LOADS, [ingestion.commit() for ingestion in batches]
    )
    report = loads.selectExpr("'loaded' AS file_action", "*")
    if skipped_path.exists():
        unchanged = spark.read.schema(_FILE_SCHEMA).parquet(str(skipped_path))
        unchanged = unchanged.selectExpr(
            "*", "'skipped' AS file_action", f"{source_system_id}L AS source_system_id"
        )
        report = report.unionByName(unchanged, allowMissingColumns=True)
    return report


def open_batches(
    store: Store,
    path: object,
    mode: str = LoadMode.LOAD_VALID,
    *,
    source_system_id: int = SourceSystem.FILES,
    files_per_batch: int = FILES_PER_BATCH,
    reload: bool = False,
    rule_types: Mapping[str, RuleType] = BUILT_IN_TYPES,
    on_skipped: Callable[[Sequence[FeedFile]], None] | None = None,
) -> Iterator[BatchIngestion]:
    """Yield unfinished batches, then batches of pending files. Commit each batch before requesting the next."""
    if mode not in FILE_MODES:
        raise ValueError(
            f"The loading mode must be one of {', '.join(FILE_MODES)}, not {mode!r}"
        )
    feed = open_feed(store.spark, path)
    rules = load_rules(store["validation_rules"], rule_types)

    def open_batch(
        files: Sequence[FeedFile], resumed_batch: Batch | None = None
    ) -> Iterator[BatchIngestion]:
        recent_sizes = store.ledger.recent_batch_sizes()
        if (
            len(recent_sizes) >= MAX_RECENT_BATCHES
            or sum(recent_sizes) >= MAX_RECENT_RECORDS
        ):
            store.ledger.update_id_table()
        with Workspace(store.spark, row_group_bytes=ROW_GROUP_BYTES) as work:
            lines, counts = feed.read(files, work)
            loads = [
                PlannedLoad(file.name, count, file.path, file.version)
                for file, count in zip(files, counts)
            ]
            if resumed_batch:
                request_args = (
                    resumed_batch.key,
                    LoadMode(resumed_batch.mode),
                    resumed_batch.source_system_id,
                )
            else:
                # Two jobs that find the same files open the same batch, and only one of them can commit it.
                fingerprint = hashlib.sha256(
                    f"{mode} {source_system_id} {loads}".encode()
                ).hexdigest()
                request_args = (
                    uuid.uuid4().hex if reload else fingerprint,
                    LoadMode(mode),
                    int(source_system_id),
                )
            records = assign_record_positions(
                lines, broadcast(build_load_plan(store.spark, loads)), work
            )
            yield BatchIngestion(
                store,
                BatchRequest("files", *request_args, loads, feed.address),
                records,
                rules,
                work,
            )

    resumed_files = set()
    for batch, files in _iter_resumable_batches(store.ledger, feed):
        yield from open_batch(files, batch)
        resumed_files.update(files)
    pages = (
        [file for file in page if file not in resumed_files] for page in feed.pages()
    )
    pending_files = (
        chain.from_iterable(pages)
        if reload
        else _iter_unloaded_files(store.ledger, pages, on_skipped)
    )
    for files in batched(pending_files, files_per_batch):
        yield from open_batch(files)


def plan_loads(lines: DataFrame, work: Workspace) -> DataFrame:
    """Plan a dry run over any number of files: assign each a ``load_no`` by name and a ``rows_before`` offset."""
    files = (
        lines.groupBy("file_name").agg(expr(RECORD_COUNT)).selectExpr("*", "1L AS one")
    )
    numbered = SortedTable(files, ["file_name"], work).running_totals(
        load_no=SumOf("one"), so_far=SumOf("total_rows")
    )
    return work.save(
        numbered.selectExpr(
            "*", "file_name AS file_path", "so_far - total_rows AS rows_before"
        )
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Return every record in the files with its raw fields, typed fields and validation errors."""
    return validate(parse_records(lines))


def assign_record_positions(
    lines: DataFrame, loads: DataFrame, work: Workspace
) -> DataFrame:
    """Return the planned files' validated records with their ``load_no`` and their ``position`` across all files.

    In ``lines``, the ``file_name`` column holds the load's ``file_path``. In the result it holds its ``file_name``.
    """
    records = parse_records(lines, work=work).withColumnRenamed(
        "file_name", "file_path"
    )
    records = records.join(
        loads.select("file_path", "file_name", "load_no", "rows_before"), "file_path"
    )
    positioned = records.selectExpr(
        "* EXCEPT (file_path, rows_before)", "rows_before + line_number - 1 AS position"
    )
    return validate(positioned)


def _iter_resumable_batches(
    ledger: Ledger, feed: Feed
) -> Iterator[tuple[Batch, list[FeedFile]]]:
    """Yield the feed's open batches with their files. Abort any batch whose files have changed or are missing."""
    for batch in (
        batch for batch in ledger.open_batches() if batch.feed == feed.address
    ):
        planned_keys = {
            (load.file_path, load.file_version) for load in ledger.planned_loads(batch)
        }
        files = [
            file
            for page in feed.pages()
            for file in page
            if (file.path, file.version) in planned_keys
        ]
        if len(files) == len(planned_keys):
            yield batch, files
        else:
            logger.warning(
                "Giving up the batch begun at %s, since its files have changed",
                batch.started_at,
            )
            ledger.give_up(batch)


def _iter_unloaded_files(
    ledger: Ledger,
    pages: Iterable[list[FeedFile]],
    on_skipped: Callable[[Sequence[FeedFile]], None] | None,
) -> Iterator[FeedFile]:
    join_keys = ["file_path", "file_version"]
    loaded_files = ledger.added(LOADS).select(join_keys)
    for page in pages:
        listed_files = broadcast(
            literal_table(ledger.spark, (file[:3] for file in page), _FILE_SCHEMA)
        )
        loaded_keys = set(
            map(
                tuple,
                loaded_files.join(listed_files, join_keys, "left_semi")
                .distinct()
                .collect(),
            )
        )
        if loaded_keys and on_skipped:
            on_skipped(
                [file for file in page if (file.path, file.version) in loaded_keys]
            )
        yield from (
            file for file in page if (file.path, file.version) not in loaded_keys
        )
