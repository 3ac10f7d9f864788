"""Prefilters a large stored table by a batch of transaction ids to avoid shuffling the whole table."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, expr

from tallyhouse.domain import MAX_ID_LENGTH
from tallyhouse.functions.membership import is_in_sql
from tallyhouse.session import MAX_PUSHED_VALUES
from tallyhouse.sources.stored_ids import ID_STEM
from tallyhouse.sources.workspace import Workspace

# Above this many id stems, a batch is too scattered to benefit from predicate pushdown.
MAX_STEMS = 2048
# More range predicates would make the scan's generated code too large to compile.
MAX_RANGES = 24
# Up to this many ids, their 64-bit hashes are broadcast directly.
MAX_HASHES = 200_000
# Maximum Bloom filter size in 64-bit words, which bounds the broadcast size regardless of the data.
MAX_WORDS = 1 << 22
_IDS_PER_WORD = 4
_SATURATED_IDS_PER_WORD = 24

_ID_HASH_SQL = "xxhash64(transaction_id)"


@dataclass(frozen=True)
class IdBatch:
    """A batch of rows with a ``transaction_id`` column, plus statistics that bound the count and range of its ids."""

    rows: DataFrame
    count: int
    lowest: str | None
    highest: str | None
    estimated_stems: float = math.inf

    @classmethod
    def of(cls, rows: DataFrame) -> IdBatch:
        """Compute id statistics for rows that are cheap to rescan."""
        return cls(rows, *rows.agg(*_build_id_aggregates().values()).first())

    @classmethod
    def saved(cls, rows: DataFrame, work: Workspace) -> IdBatch:
        """Materialize rows that are expensive to compute, collecting id statistics in the same pass."""
        stem_count_expr = approx_count_distinct(expr(ID_STEM), rsd=0.15)
        saved_rows, metrics = work.save_measured(
            rows, **_build_id_aggregates(), estimated_stems=stem_count_expr
        )
        return cls(saved_rows, **metrics)

    @cached_property
    def stems(self) -> dict[str, tuple[str, str]] | None:
        """The min and max id per stem, or None if there are too many stems. Increasing ids typically have few."""
        if self.estimated_stems > MAX_STEMS:
            return None
        by_stem = self.rows.filter("transaction_id IS NOT NULL").groupBy(expr(ID_STEM))
        stem_bounds = by_stem.agg(
            F.min("transaction_id"), F.max("transaction_id")
        ).take(2 * MAX_STEMS)
        return (
            {stem: (low, high) for stem, low, high in stem_bounds}
            if len(stem_bounds) < 2 * MAX_STEMS
            else None
        )

    @property
    def saturates_filter(self) -> bool:
        return self.count > max(MAX_HASHES, MAX_WORDS * _SATURATED_IDS_PER_WORD)

    def in_ranges(self) -> Column:
        """Build a pushdown predicate that covers every id in the batch and lets Parquet skip row groups and pages.

        Ids that are the only one in their stem, such as old ids among increasing ones, go into an IN list if there are
        few enough. Parquet checks each against its Bloom filters, which also prunes files whose min/max range covers
        the id.
        """
        ranges = (
            list(self.stems.values()) if self.stems else [(self.lowest, self.highest)]
        )
        singleton_ids = {low for low, high in ranges if low is not None and low == high}
        in_list_ids = (
            singleton_ids if len(singleton_ids) <= MAX_PUSHED_VALUES else set()
        )
        ranges = [(low, high) for low, high in ranges if low not in in_list_ids]
        ranges = _merge_ranges(ranges) if len(ranges) > MAX_RANGES else ranges
        range_predicates = (
            col("transaction_id").between(low, high) for low, high in ranges
        )
        return reduce(
            or_, range_predicates, expr(is_in_sql("transaction_id", in_list_ids))
        )

    def candidates_in(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows matching the batch's ids, plus false positives. An exact join or grouping must follow.

        ``stored`` is scanned with the :meth:`in_ranges` predicate and is not shuffled. Large batches use a blocked
        Bloom filter (Putze, Sanders and Singler, 2007) held in a DataFrame, where each id sets three bits of one word.
        The filter is skipped if the batch would saturate it.
        """
        pruned = stored.filter(self.in_ranges())
        if self.count <= MAX_HASHES:
            hashes = self.rows.selectExpr(f"{_ID_HASH_SQL} AS _hash")
            return pruned.join(
                broadcast(hashes), expr(f"{_ID_HASH_SQL} = _hash"), "left_semi"
            )
        if self.saturates_filter:
            return pruned
        word_index = f"shiftrightunsigned({_ID_HASH_SQL}, 18) % {min(self.count // _IDS_PER_WORD + 1, MAX_WORDS)}"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({_ID_HASH_SQL}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        bloom_filter = self.rows.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        return pruned.join(
            broadcast(bloom_filter),
            expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
            "left_semi",
        )


def _merge_ranges(ranges: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """Merge ranges into at most ``MAX_RANGES`` covering ranges, splitting at the largest numeric gaps between ids."""

    def compute_gap(prev_id: str, next_id: str) -> float:
        are_comparable = (
            len(prev_id) == len(next_id) <= MAX_ID_LENGTH
            and (prev_id[2:] + next_id[2:]).isdecimal()
        )
        return int(next_id[2:]) - int(prev_id[2:]) if are_comparable else math.inf

    ranges = sorted(ranges, key=lambda bounds: (len(bounds[0]), bounds))
    indices_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: -compute_gap(ranges[i - 1][1], ranges[i][0]),
    )
    groups = (
        ranges[start:end]
        for start, end in pairwise(
            [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)]
        )
    )
    return [
        (min(low for low, _ in group), max(high for _, high in group))
        for group in groups
    ]


def _build_id_aggregates() -> dict[str, Column]:
    return {
        "count": F.count("transaction_id"),
        "lowest": F.min("transaction_id"),
        "highest": F.max("transaction_id"),
    }
