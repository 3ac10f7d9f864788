"""Streaming loader that ingests each flush of messages as one audited load, with the same validation as file loads.

Deduplication uses the ledger's ID table rather than streaming state. A duplicate ID is therefore rejected regardless of
when or by which loader it was first accepted, and the rejected message is logged instead of silently dropped.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.domain import LoadMode, SourceSystem
from tallyhouse.operators.rules import BUILT_IN_TYPES, RuleType, load_rules
from tallyhouse.plans.intake import BatchIngestion
from tallyhouse.plans.maintenance import merge_small_files
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batches import BatchRequest
from tallyhouse.sources.janitor import DEFAULT_GRACE
from tallyhouse.sources.ledger import ERRORS, TRANSACTIONS
from tallyhouse.sources.messages import encode_dead_letters
from tallyhouse.sources.store import BACKLOGS, DEAD_LETTERS, Store
from tallyhouse.sources.topics import MessageSink, MessageSource, Outbox
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.backlog import Backlog, Cut
from tallyhouse.streaming.flushes import Flush, for_each_flush

logger = logging.getLogger(__name__)

Listener = Callable[[DataFrame, Flush], object]


def dead_letter_outbox(store: Store) -> Outbox:
    """Return the store's default dead-letter sink."""
    return Outbox(store.root / DEAD_LETTERS)


class StreamLoader:
    """Loads messages into a store. Validation rules are read once at construction; users are reloaded on every flush.

    A flush ends as soon as its valid message count reaches the flush size. ``listeners`` receive each flush's
    accepted transactions, and the last flush may be redelivered after a restart.

    Every ``flushes_per_upkeep`` flushes, a background thread updates the ID table and compacts small files without
    blocking ingestion. Replaced files are deleted after the ``grace`` period, so a flush must finish in less time.
    """

    def __init__(
        self,
        store: Store,
        dead_letters: MessageSink | None = None,
        listeners: Sequence[Listener] = (),
        rule_types: Mapping[str, RuleType] = BUILT_IN_TYPES,
        source_system_id: int = SourceSystem.STREAM,
        flushes_per_upkeep: int = 16,
        grace: timedelta = DEFAULT_GRACE,
    ):
        self._store = store
        self._dead_letters = dead_letters or dead_letter_outbox(store)
        self._listeners = listeners
        self._source_system_id = int(source_system_id)
        self._flushes_per_upkeep = flushes_per_upkeep
        self._grace = grace
        self._rules = load_rules(store["validation_rules"], rule_types)
        self._upkeep_thread = ThreadPoolExecutor(1, "upkeep")
        self._upkeep: Future | None = None

    def run(
        self,
        source: MessageSource,
        flush_size: int,
        flush_interval: timedelta | None = None,
        name: str = "loader",
    ) -> None:
        """Load messages, resuming from the checkpoint for ``name`` if one exists.

        With a ``flush_interval``, run until stopped and commit any partial flush at each interval. Without one,
        drain the available messages in full flushes, commit the remainder, and return.
        """
        backlog = Backlog(self._store.root / BACKLOGS / name)
        self._start(
            backlog,
            source,
            flush_size,
            flush_interval,
            name,
            holds_rest=not flush_interval,
        ).awaitTermination()
        backlog.cut_off_rest()
        self._load_due(backlog)
        if self._upkeep:
            self._upkeep.result()

    def start(
        self,
        source: MessageSource,
        flush_size: int,
        flush_interval: timedelta | None = None,
        name: str = "loader",
    ) -> StreamingQuery:
        """Like :meth:`run`, but non-blocking. Each micro-batch is fully committed and may end in a partial flush."""
        backlog = Backlog(self._store.root / BACKLOGS / name)
        return self._start(
            backlog, source, flush_size, flush_interval, name, holds_rest=False
        )

    def _start(
        self,
        backlog: Backlog,
        source: MessageSource,
        flush_size: int,
        flush_interval: timedelta | None,
        name: str,
        holds_rest: bool,
    ) -> StreamingQuery:
        def load_pending_flushes() -> None:
            if not holds_rest:
                backlog.cut_off_rest()
            if any(backlog.due()):
                id_update_future.result()
                self._load_due(backlog)

        def process_micro_batch(batch_df: DataFrame, micro_batch: Flush) -> None:
            backlog.take_in(batch_df, micro_batch, flush_size)
            load_pending_flushes()

        if flush_size < 1:
            raise ValueError("The flush size must be at least 1")
        # Sync the ID table with the ledger in the background while the first micro-batch is decoded.
        self._upkeep = id_update_future = self._upkeep_thread.submit(self._update_ids)
        load_pending_flushes()
        messages_df = source.read_stream(self._store.spark, flush_size)
        return for_each_flush(
            messages_df,
            process_micro_batch,
            self._store.root / "checkpoints" / name,
            flush_interval,
        )

    def _load_due(self, backlog: Backlog) -> None:
        """Commit pending flushes and publish their results. Retries are idempotent and complete any unfinished work."""
        ledger = self._store.ledger
        pending_cuts = list(backlog.due())
        closed_load_ids = (
            ledger.latest_closed(pending_cuts[0].flush.stream_id)
            if pending_cuts
            else {}
        )
        resume_index = next(
            (
                index
                for index, cut in enumerate(pending_cuts)
                if cut.flush.token in closed_load_ids
            ),
            0,
        )
        for cut in pending_cuts[resume_index:]:
            if load_id := closed_load_ids.get(cut.flush.token):
                results = (
                    ledger.read(table).filter(col("load_id") == load_id)
                    for table in (TRANSACTIONS, ERRORS)
                )
            else:
                piece_name = self._commit(cut, backlog.records(cut))
                results = (
                    ledger.read_pieces(table, [piece_name])
                    for table in (TRANSACTIONS, ERRORS)
                )
            self._pass_on(*results, cut.flush)
            maintenance_queued = self._upkeep and not (
                self._upkeep.running() or self._upkeep.done()
            )
            if (
                cut.flush.number + 1
            ) % self._flushes_per_upkeep == 0 and not maintenance_queued:
                self._upkeep = self._upkeep_thread.submit(self._keep_up)
        backlog.mark_loaded()

    def _commit(self, cut: Cut, records: DataFrame) -> str:
        flush, load, _ = cut
        request = BatchRequest(
            flush.stream_id,
            flush.token,
            LoadMode.STREAM,
            self._source_system_id,
            [load],
        )
        with Workspace(self._store.spark) as workspace:
            return BatchIngestion(
                self._store,
                request,
                records.selectExpr("*", "1L AS load_no"),
                self._rules,
                workspace,
            ).commit()

    def _pass_on(
        self, accepted_df: DataFrame, rejected_df: DataFrame, flush: Flush
    ) -> None:
        run_in_parallel(
            self._store.spark,
            partial(
                self._dead_letters.publish,
                encode_dead_letters(rejected_df),
                flush.token,
            ),
            *(partial(listener, accepted_df, flush) for listener in self._listeners),
        )

    def _update_ids(self) -> None:
        """Update the ID table, then open it so that its file listing is cached for the next flush."""
        self._store.ledger.update_id_table()
        self._store.ledger.stored_ids()

    def _keep_up(self) -> None:
        """Run ledger maintenance. Failures are only logged, since loads stay correct and the next run catches up."""
        try:
            self._update_ids()
            merge_small_files(self._store.ledger)
            self._store.janitor.sweep(self._grace)
        except Exception:
            logger.exception("The ledger's upkeep failed")
