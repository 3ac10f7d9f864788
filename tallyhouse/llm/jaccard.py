"""Exact Jaccard similarity self-join on word shingles, computed as a blocked self-product of the document-shingle matrix.

1. Count shingle frequencies. The matrix is partitioned into row bands and column stripes. Each band computes partial
   counts, and each stripe aggregates them and returns the corpus-wide frequency levels to the bands.
2. Apply prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). At threshold ``t``, at most ``n - ceil(t * n)`` of a
   document's ``n`` shingles can be missing from a match. Its prefix is that many plus one of its rarest shingles, so the
   prefixes of linked documents must overlap. Most documents have only unique shingles in their prefix and are pruned.
3. Group the remaining candidates into blocks. All documents sharing a prefix shingle are assigned to the block of the
   top-ranked document among them.
4. Multiply each block by its transpose in tiles of bounded size to get intersection sizes. Discard pairs whose
   intersection is below ``t / (1 + t)`` times the sum of their sizes.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    desc,
    expr,
    to_json,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.linking import (
    TILE_SUMMARY_SCHEMA,
    group_exact_duplicates,
    link_classes,
    summarise_tile,
)
from tallyhouse.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tallyhouse.llm.rows import packed, unpack_rows
from tallyhouse.llm.tasks import select_id_and_text, ship_package
from tallyhouse.llm.words import is_space, hash_shingles, split_words
from tallyhouse.operators.skew import with_group_totals
from tallyhouse.sources.workspace import Workspace

_PROFILE_SCHEMA = "doc_id bigint, times bigint, n_shingles bigint, prefix array<bigint>, digest binary, text string"
_ROUTING_SCHEMA = "origin int, stripe int"
_BLOCK_ROW_HASH_SQL = "xxhash64(digest, block)"

# Columns that contribute to more than this fraction of a tile's cells use dense matrix multiplication.
_DENSITY_THRESHOLD = 1 / 256
_MAX_DENSE_CELLS_PER_BATCH = 2**21
_MAX_PRODUCTS_PER_BATCH = 2**20
_KEYS_AT_ONCE = 2**20
_REPEATS_AT_ONCE = 2**16
# Stripes are widened only once every task has this many, to keep the load balanced.
_STRIPES_PER_TASK = 8


@dataclass(frozen=True)
class BlockingSettings:
    """Approximate limits on how much of the matrix a task holds in memory. These do not affect the result.

    Every band shuffles one row to every stripe. A stripe needs far less memory per shingle than a band, so it holds up
    to ``bands_per_stripe`` bands' worth of shingles, which results in fewer, larger shuffle rows.
    """

    band_bytes: int = 2**22
    tile_rows: int = 1500
    tile_shingles: int = 2**19
    bands_per_stripe: int = 16

    def bands_and_stripes(self, text_bytes: int, partitions: int) -> tuple[int, int]:
        num_bands = math.ceil(text_bytes / self.band_bytes)
        return num_bands, max(
            math.ceil(num_bands / self.bands_per_stripe),
            min(num_bands, _STRIPES_PER_TASK * partitions),
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    blocking: BlockingSettings = BlockingSettings(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each row of ``docs`` (``doc_id, text``).

    Each text is represented as its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter text is a
    single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is
    the minimum id in the connected component. There are no false negatives. Identical sets are compared only once.

    Counting links within a cluster of near duplicates is quadratic in the cluster size, distributed across tiles. If
    ``count_links`` is false, ``n_links`` is omitted and texts already known to be connected are not compared again.
    The components are the same, and a tight cluster of any size takes linear time.

    Edge cases: a null or empty text has no shingles and no links. Texts are never truncated. A row with a null id has
    no links and a null component. Duplicate rows count as one document, but each gets an output row; different texts
    with the same id are each compared under that id. Other columns are ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession)
    texts = select_id_and_text(docs)
    total_bytes, max_duplicate_bytes = _compute_byte_sizes(texts)
    # Duplicate rows hash to the same band, so deduplicate them first if they could exceed its size limit.
    should_deduplicate = max_duplicate_bytes > blocking.band_bytes
    if should_deduplicate:
        texts = work.save(
            texts.groupBy("doc_id", "text").agg(count("*").alias("times"))
        )
    else:
        texts = texts.selectExpr("*", "1L AS times")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bands, num_stripes = blocking.bands_and_stripes(total_bytes, partitions)
    join = _JaccardJoinKernel(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        num_bands,
        num_stripes,
    )

    profiles = work.save(_profiles(texts, join, partitions))
    candidates = profiles.filter(
        "digest IS NOT NULL AND doc_id IS NOT NULL"
    ).withColumnRenamed("doc_id", "id")
    members = work.save(group_exact_duplicates(candidates))
    representatives = candidates.join(members.filter("id = first"), ["id", "digest"])
    contents = representatives.select(
        "digest", "first", "copies", "text"
    ).dropDuplicates(["digest"])
    rows = _explode_blocks(work.save(_assign_blocks(representatives)), blocking)
    summaries = (
        _multiply_all_slices(rows, contents, join)
        if count_links
        else _multiply_for_components(rows, contents, join, work)
    )

    components = link_classes(members, summaries, work).withColumnRenamed(
        "id", "doc_id"
    )
    result_exprs = (
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    joined = profiles.join(components, ["doc_id", "digest"], "left")
    joined = (
        _replicate_rows(joined, partitions) if should_deduplicate else joined
    ).selectExpr("doc_id", "n_shingles", *result_exprs)
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near duplicates, keeping the lowest-id row of each :func:`jaccard_join` component unchanged.

    Rows with the same id are deduplicated by text in descending order, then by the JSON of the other columns in
    ascending order. Rows with a null id or no words have no links and are retained.
    """
    rows = packed(docs, doc_id=col("doc_id").cast("bigint"))
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"), tiebreaker)
    )
    rows_with_id = rows_with_id.withColumn("place", row_number).filter("place = 1")
    representatives = jaccard_join(
        docs, shingle_words, threshold, count_links=False
    ).filter("doc_id = component_id")
    deduplicated = rows_with_id.join(
        representatives.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return unpack_rows(deduplicated).union(unpack_rows(rows.filter("doc_id IS NULL")))


def _compute_byte_sizes(texts: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the maximum size per id, excluding that id's longest row."""
    # Add per-row overhead, since even an empty text uses memory.
    row_bytes = expr("coalesce(octet_length(text), 0) + 16L")
    sizes_by_id = texts.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("size"), F.max(row_bytes).alias("longest")
    )
    return tuple(
        sizes_by_id.selectExpr(
            "coalesce(sum(size), 1)", "coalesce(max(size - longest), 0)"
        ).first()
    )


def _replicate_rows(rows: DataFrame, partitions: int) -> DataFrame:
    """Replicate each row by its ``times`` count, splitting large counts across tasks to avoid skew."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0, times - 1, {_REPEATS_AT_ONCE})) AS done"
    )
    replicate_expr = f"explode(sequence(1, least(times - done, {_REPEATS_AT_ONCE})))"
    return chunks.repartition(partitions, "doc_id", "done").selectExpr(
        "*", replicate_expr
    )


def _profiles(texts: DataFrame, join: _JaccardJoinKernel, partitions: int) -> DataFrame:
    """Return each document's shingle count and non-unique prefix shingles, plus its digest and text if there are any."""

    def partition_and_group(rows: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin. With so few bands or stripes per task, hashing would cause skew."""
        return rows.repartitionById(partitions, id_col).groupBy(id_col)

    bands = partition_and_group(
        texts.selectExpr(
            "*", f"int(pmod(xxhash64(doc_id, text), {join.bands})) AS band"
        ),
        "band",
    )
    counts = bands.applyInArrow(
        lambda band: join.count_band(band),
        f"{_ROUTING_SCHEMA}, keys binary, counts binary",
    )
    frequency_levels = partition_and_group(counts, "stripe").applyInArrow(
        _compute_frequency_levels, f"{_ROUTING_SCHEMA}, levels binary"
    )
    cogrouped = bands.cogroup(partition_and_group(frequency_levels, "origin"))
    return cogrouped.applyInArrow(
        lambda band, stripe_levels: join.profile_band(band, stripe_levels),
        _PROFILE_SCHEMA,
    )


def _assign_blocks(representatives: DataFrame) -> DataFrame:
    """Return ``digest, n_shingles, blocks`` for each set that shares a prefix shingle with another.

    The set with the longest shared prefix ranks first and determines the block id, so near duplicates cluster in few
    blocks. A block id collision is harmless: it only merges the blocks.
    """
    rank_expr = "shiftleft(-bigint(least(size(prefix), 65535)), 47) + shiftrightunsigned(xxhash64(digest), 17)"
    ranked = representatives.selectExpr(
        "digest", "n_shingles", "prefix", f"{rank_expr} AS standing"
    )
    postings = ranked.selectExpr(
        "digest", "n_shingles", "standing", "explode(prefix) AS shingle"
    )
    assignments = with_group_totals(
        postings, ["shingle"], "digest", block="min(standing)", sets="sum(1)"
    ).filter("sets > 1")
    return assignments.groupBy("digest", "n_shingles").agg(
        collect_set("block").alias("blocks")
    )


def _explode_blocks(blocks: DataFrame, blocking: BlockingSettings) -> DataFrame:
    """Return one row per set and block, where ``share`` is the fraction of a slice that the set occupies."""
    # Cap the share: a row cannot be split, so extra slices would not help with an oversized one.
    share_expr = f"least(greatest(n_shingles / {blocking.tile_shingles}, 1 / {blocking.tile_rows}), 0.5)"
    # Round up to a multiple of a power of two so sums are exact and slicing is deterministic across stage retries.
    share_expr = f"ceil({share_expr} * {2**20}) / {2**20} AS share"
    rows = blocks.selectExpr("*", "explode(blocks) AS block")
    return rows.selectExpr(
        "digest",
        "block",
        share_expr,
        "filter(blocks, other -> other < block) AS earlier",
    )


def _multiply_all_slices(
    rows: DataFrame,
    contents: DataFrame,
    join: _JaccardJoinKernel,
    is_connected: str = "false",
) -> DataFrame:
    """Split each block into slices and multiply every pair of slices.

    Rows already known to be connected go into separate trailing slices, which are not paired with each other.
    """
    size_exprs = {
        "loose": f"sum(if({is_connected}, 0, share))",
        "connected": f"sum(if({is_connected}, share, 0))",
    }
    rows = with_group_totals(rows, ["block"], "digest", **size_exprs).withColumns(
        {name: ceil(name) for name in size_exprs}
    )
    rows = (
        rows.filter("loose > 0")
        .join(contents, "digest")
        .selectExpr(
            "*",
            f"if({is_connected}, loose + pmod({_BLOCK_ROW_HASH_SQL}, connected), pmod({_BLOCK_ROW_HASH_SQL}, loose)) AS slice",
            f"explode(sequence(0, loose + if({is_connected}, 0, connected) - 1)) AS other",
        )
    )
    return _multiply_tiles(rows, join)


def _multiply_for_components(
    rows: DataFrame, contents: DataFrame, join: _JaccardJoinKernel, work: Workspace
) -> DataFrame:
    """Find enough links to determine the connected components.

    Diagonal tiles are computed first, with the block's first row added to every slice as an anchor. Rows found to be
    connected to the anchor do not need to be compared with each other.
    """
    rows = with_group_totals(
        rows, ["block"], "digest", size="sum(share)", anchor="min(digest)"
    )
    rows = rows.withColumn("earlier", array().cast("array<bigint>"))
    rows, metrics = work.save_measured(rows, has_large=expr("bool_or(size > 1)"))
    slice_expr = f"explode(if(digest = anchor, sequence(0, ceil(size) - 1), array(pmod({_BLOCK_ROW_HASH_SQL}, ceil(size))))) AS slice"
    diagonal = _multiply_tiles(
        rows.join(contents, "digest")
        .selectExpr("*", slice_expr)
        .selectExpr("*", "slice AS other"),
        join,
    )
    if not metrics["has_large"]:
        return diagonal
    diagonal = work.save(diagonal)
    connected_to_anchor = (
        diagonal.filter("reaches_first_row")
        .select("block", "digest", "reaches_first_row")
        .distinct()
    )
    large_block_rows = rows.filter("size > 1").join(
        connected_to_anchor, ["block", "digest"], "left"
    )
    return diagonal.union(
        _multiply_all_slices(
            large_block_rows,
            contents,
            join,
            is_connected="reaches_first_row IS NOT NULL",
        )
    )


def _multiply_tiles(rows: DataFrame, join: _JaccardJoinKernel) -> DataFrame:
    """Group rows into tiles by block and unordered ``slice, other`` pair, and summarise the links in each tile."""
    tile_key_exprs = "least(slice, other) AS low", "greatest(slice, other) AS high"
    tiles = rows.selectExpr(
        "block",
        *tile_key_exprs,
        "slice",
        "earlier",
        "digest",
        "first",
        "copies",
        "text",
    )
    schema = f"{TILE_SUMMARY_SCHEMA}, block bigint, reaches_first_row boolean"
    return tiles.groupBy("block", "low", "high").applyInArrow(
        lambda tile: join.multiply(tile), schema
    )


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse binary matrix in COO format, ordered by column. ``keys`` holds each column's key, in sorted order."""

    row_count: int
    rows: np.ndarray
    columns: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, sets: Ragged) -> IncidenceMatrix:
        order = np.argsort(sets.values, kind="stable")
        keys = sets.values[order]
        rows = sets.owners()[order]
        is_distinct = mark_run_starts(keys, rows)
        keys, rows = keys[is_distinct], rows[is_distinct]
        is_column_start = mark_run_starts(keys)
        return cls(
            len(sets), rows, np.cumsum(is_column_start) - 1, keys[is_column_start]
        )

    def row_sums(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.row_count)

    def column_sums(self) -> np.ndarray:
        return np.bincount(self.columns, minlength=len(self.keys))

    def only(self, row_mask: np.ndarray) -> IncidenceMatrix:
        """Return the rows selected by a boolean mask, reindexed from zero."""
        entry_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        return IncidenceMatrix(
            int(row_mask.sum()),
            new_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.keys,
        )

    def times_transposed(self, other: IncidenceMatrix) -> np.ndarray:
        """Return ``self @ other.T``, the intersection size of each row pair. Both must have the same columns."""
        left_postings, right_postings = (
            Ragged(matrix.rows, lengths_to_offsets(matrix.column_sums()))
            for matrix in (self, other)
        )
        product_counts = left_postings.lengths * right_postings.lengths
        overlaps = np.zeros((self.row_count, other.row_count), np.int64)

        dense_columns = np.flatnonzero(
            product_counts > overlaps.size * _DENSITY_THRESHOLD
        )
        batch_size = max(_MAX_DENSE_CELLS_PER_BATCH // max(*overlaps.shape, 1), 1)
        for start in range(0, len(dense_columns), batch_size):
            columns = dense_columns[start : start + batch_size]
            left = _to_dense(left_postings.take(columns), self.row_count)
            right = _to_dense(right_postings.take(columns), other.row_count)
            overlaps += (left.T @ right).astype(np.int64)

        product_counts[dense_columns] = 0
        sparse_columns = np.flatnonzero(product_counts)
        batch_starts = np.flatnonzero(
            mark_run_starts(
                np.cumsum(product_counts[sparse_columns]) // _MAX_PRODUCTS_PER_BATCH
            )
        )
        for columns in np.split(sparse_columns, batch_starts)[1:]:
            left = left_postings.take(columns)
            right = right_postings.take(np.repeat(columns, left.lengths))
            np.add.at(
                overlaps.reshape(-1),
                np.repeat(left.values, right.lengths) * other.row_count + right.values,
                1,
            )
        return overlaps


def _to_dense(columns: Ragged, row_count: int) -> np.ndarray:
    matrix = np.zeros((len(columns), row_count), np.float32)
    matrix[columns.owners(), columns.values] = 1
    return matrix


def _compute_frequency_levels(stripe: pa.Table) -> pa.Table:
    """Return the frequency level of each band's keys: the log-scaled total count, which is 0 for a unique key."""
    keys = Ragged.of_texts(stripe["keys"]).values.view(np.uint32)
    counts = Ragged.of_texts(stripe["counts"])
    num_buckets = math.ceil(len(keys) / _KEYS_AT_ONCE)
    bucket_ids = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
    levels = np.empty(len(keys), np.uint8)
    for bucket_id in range(num_buckets):
        indices = np.flatnonzero(bucket_ids == bucket_id)
        _, columns = np.unique(keys[indices], return_inverse=True)
        levels[indices] = np.ceil(
            4 * np.log2(np.bincount(columns, counts.values[indices]))
        )[columns]
    encoded_levels = (
        Ragged(levels, counts.offsets).to_binary().cast(stripe["keys"].type)
    )
    return pa.table(
        {
            "origin": stripe["origin"],
            "stripe": stripe["stripe"],
            "levels": encoded_levels,
        }
    )


@dataclass(frozen=True)
class _JaccardJoinKernel:
    """Executor-side operations on a single band or tile."""

    shingle_words: int
    threshold: Fraction
    bands: int
    stripes: int

    def _matrix(self, rows: pa.Table) -> IncidenceMatrix:
        texts = Ragged.of_texts(rows["text"])
        return IncidenceMatrix.of(
            hash_shingles(
                split_words(texts, ~is_space(texts.values)).hashes, self.shingle_words
            )
        )

    def count_band(self, band: pa.Table) -> pa.Table:
        """Count a band's shingles, returning one row per stripe with five bytes per distinct shingle.

        The upper 32 bits of a hash select the stripe and the lower 32 bits are the key within it. Key collisions and
        saturated counts only make the frequency order approximate. The order is still the same for all documents,
        which is all that prefix filtering requires.
        """
        matrix = self._matrix(band)
        stripe_ids = (
            (matrix.keys >> np.uint64(32)) * np.uint64(self.stripes) >> np.uint64(32)
        ).astype(np.int32)
        offsets = np.append(
            np.flatnonzero(mark_run_starts(stripe_ids)), len(stripe_ids)
        )
        arrays = {
            "keys": matrix.keys.astype(np.uint32),
            "counts": matrix.column_sums().clip(max=255).astype(np.uint8),
        }
        origin = np.full(len(offsets) - 1, band["band"][0].as_py(), np.int32)
        binary_columns = {
            name: Ragged(values, offsets).to_binary().cast(pa.binary())
            for name, values in arrays.items()
        }
        return pa.table(
            {"origin": origin, "stripe": stripe_ids[offsets[:-1]], **binary_columns}
        )

    def profile_band(self, band: pa.Table, stripe_levels: pa.Table) -> pa.Table:
        matrix = self._matrix(band)
        levels = Ragged.of_texts(stripe_levels.sort_by("stripe")["levels"]).values[
            matrix.columns
        ]
        sizes = matrix.row_sums()
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        unique_counts = np.bincount(matrix.rows[levels == 0], minlength=len(band))
        shared_prefix_lengths = np.clip(
            sizes - min_overlap + 1 - unique_counts, 0, sizes
        )
        is_candidate = shared_prefix_lengths > 0

        entries = np.flatnonzero(is_candidate[matrix.rows])
        entries = entries[np.lexsort((levels[entries], matrix.rows[entries]))]
        sets = Ragged(
            matrix.keys[matrix.columns[entries]].view(np.int64),
            lengths_to_offsets(sizes * is_candidate),
        )
        prefixes = Ragged(
            sets.values[
                concat_ranges(sets.offsets[:-1] + unique_counts, shared_prefix_lengths)
            ],
            lengths_to_offsets(shared_prefix_lengths),
        )
        digests = pa.array(
            [xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets],
            pa.binary(),
        )
        texts = band["text"].take(pa.array(np.arange(len(band)), mask=~is_candidate))
        columns = [
            band["doc_id"],
            band["times"],
            sizes,
            prefixes.to_lists(),
            digests,
            texts,
        ]
        return pa.table(
            columns, ["doc_id", "times", "n_shingles", "prefix", "digest", "text"]
        )

    def multiply(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest")
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        in_low = tile["slice"].to_numpy() == low
        in_high = tile["slice"].to_numpy() == high

        def count_overlaps(matrix: IncidenceMatrix) -> np.ndarray:
            return matrix.only(in_low).times_transposed(matrix.only(in_high))

        matrix = self._matrix(tile)
        sizes, (numerator, denominator) = (
            matrix.row_sums(),
            self.threshold.as_integer_ratio(),
        )
        is_linked = count_overlaps(matrix) * (numerator + denominator) >= numerator * (
            sizes[in_low, None] + sizes[in_high]
        )
        # Count a pair only in the first block it shares, to avoid double counting.
        if len((earlier_blocks := Ragged.of_lists(tile["earlier"])).values):
            is_linked &= count_overlaps(IncidenceMatrix.of(earlier_blocks)) == 0
        left, right = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
        summary = summarise_tile(
            tile, [(np.flatnonzero(in_low)[left], np.flatnonzero(in_high)[right])]
        )
        summary = summary.append_column("block", tile["block"][: len(summary)])
        return summary.append_column(
            "reaches_first_row", pc.equal(summary["root"], tile["first"][0])
        )
