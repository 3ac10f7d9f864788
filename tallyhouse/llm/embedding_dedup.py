"""Near-duplicate detection for embeddings, using inverted lists with product quantization (PQ) and exact reranking.

Spark co-locates each inverted list with the queries that probe it, in tiles of bounded size. Short lists share a tile,
so a query is shuffled once for all of them, in half precision, and list members are shuffled as PQ codes. The codes
give a lower bound on each distance. Full vectors are shuffled only for the pairs that this bound does not prune, to
compute their exact cosine similarity. There are therefore no false positives, and a link is missed only if its two
lists are not probed together.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    greatest,
    lit,
    size,
)

from tallyhouse.llm.linking import (
    TILE_SUMMARY_SCHEMA,
    Links,
    group_exact_duplicates,
    link_classes,
    summarise_tile,
)
from tallyhouse.llm.quantizer import (
    VECTORS_PER_LIST,
    Quantizer,
    compute_list_totals,
    normalize_vectors,
)
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.tasks import Batches, split_batches, map_batches
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.workspace import Workspace

_MAX_CELLS_PER_BATCH = 2**21
_MIN_TILE_ROWS = 2**7
_MAX_TILE_ROWS = 2**16
_MAX_DEFAULT_LISTS = 2**12
_MAX_HOLDOUT_SIZE = 2**12
# Index only the most common vector lengths to bound the broadcast size. Other lengths use brute-force search.
_INDEXED_LENGTHS = 8
# Tolerance for rounding errors in half-precision queries and single-precision distances.
_BOUND_SLACK = 4e-3
# Sentinel list id: the vector has a candidate as a list member. Real ids mark the lists where it has one as a query.
_MEMBER_MARKER = -1


@dataclass(frozen=True)
class IndexSettings:
    """Settings for index training and tiling.

    Each vector length has its own index, for which at most ``sample_values`` values are collected to the driver.
    Up to a quarter of that sample is held out to calibrate the probes. ``recall`` is the target recall for pairs
    exactly at the threshold; closer pairs are found more often, and 1 makes the search exact. ``lists`` defaults to
    the square root of the number of distinct vectors, capped at 4,096. Training uses 40 vectors per list and runs on
    Spark if the collected sample is too small.

    A tile has about ``tile_rows`` members and as many queries, or fewer if either side would exceed ``tile_values``
    values. The default is the number of vectors per shuffle partition, capped at 65,536. Neither affects the result.
    """

    sample_values: int = 2**23
    lists: int | None = None
    recall: float = 0.995
    tile_rows: int | None = None
    tile_values: int = 2**22

    def sizes(self, length: int, count: int) -> tuple[int, int, int]:
        """Return the sample size, holdout size and number of lists for ``count`` vectors of the given length."""
        sample_size = min(max(self.sample_values // length, 1), count)
        holdout_size = min(sample_size // 4, _MAX_HOLDOUT_SIZE)
        target_lists = self.lists or min(math.isqrt(count), _MAX_DEFAULT_LISTS)
        return (
            sample_size,
            holdout_size,
            max(
                min(
                    target_lists,
                    sample_size // 4,
                    (count - holdout_size) // VECTORS_PER_LIST,
                ),
                1,
            ),
        )


class _Indexes(dict[int, Quantizer]):
    def __missing__(self, length: int) -> Quantizer:
        return Quantizer.untrained(length)


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and they match on the
    ``within`` column, if given. ``component_id`` is the lowest id in the connected component, and that vector is kept.
    Exact duplicates are compared only once, regardless of the number of copies.

    Edge cases: a vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or has a
    null ``within`` value. Vectors of different lengths are never linked. A row with a null id has no links and no
    component, and is kept. Duplicate rows count as one vector and each gets its result. Other columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    work = Workspace(vectors.sparkSession)
    rows = _with_digests(vectors, within)
    valid_rows = rows.filter("digest IS NOT NULL")
    members = work.save(group_exact_duplicates(valid_rows))

    indexes = vectors.sparkSession.sparkContext.broadcast(
        _fit_indexes(valid_rows, threshold, settings, work)
    )
    distinct = (
        valid_rows.drop("id")
        .dropDuplicates(["digest"])
        .join(members.filter("id = first").drop("id"), "digest")
    )
    coded, tiles = _tiles(_quantize_vectors(distinct, indexes), "codes", settings, work)
    hits = tiles.applyInArrow(
        lambda tile: _screen_candidates(tile, indexes.value, threshold),
        "digest binary, list bigint",
    )
    _, tiles = _tiles(_filter_to_candidates(coded, hits), "vector", settings, work)
    summaries = tiles.applyInArrow(
        lambda tile: _rerank(tile, indexes.value, threshold), TILE_SUMMARY_SCHEMA
    )

    linked = rows.select("id", "digest").join(
        link_classes(members, summaries, work), ["id", "digest"], "left"
    )
    output_exprs = (
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    return linked.selectExpr(*output_exprs).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _with_digests(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return ``id, vector, scope, digest``.

    Vectors are compared only within a scope. Invalid rows get a null digest and are never compared.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (col(within) if within else lit("")).cast("string").alias("scope"),
    ).withColumn("scope", expr("concat(size(vector), ' ', scope)"))
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    is_valid = f"id IS NOT NULL AND scope IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    hash_exprs = ", ".join(
        f"lpad(hex(xxhash64({seed}, scope, vector)), 16, '0')" for seed in range(2)
    )
    return rows.withColumn(
        "digest", expr(f"if({is_valid}, unhex(concat({hash_exprs})), NULL)")
    )


def _fit_indexes(
    valid_rows: DataFrame, threshold: float, settings: IndexSettings, work: Workspace
) -> _Indexes:
    lengths = valid_rows.groupBy(size("vector").alias("length")).agg(
        count_distinct("digest").alias("count")
    )
    frequent_lengths = lengths.filter(col("count") > 2 * VECTORS_PER_LIST).orderBy(
        desc("count"), "length"
    )
    return _Indexes(
        (
            length,
            _fit_quantizer(
                valid_rows.filter(f"size(vector) = {length}"),
                length,
                count,
                threshold,
                settings,
                work,
            ),
        )
        for length, count in frequent_lengths.take(_INDEXED_LENGTHS)
    )


def _fit_quantizer(
    rows: DataFrame,
    length: int,
    count: int,
    threshold: float,
    settings: IndexSettings,
    work: Workspace,
) -> Quantizer:
    """Fit and calibrate a quantizer on a sample of ``rows``.

    Digests are uniformly distributed, so the vectors with the lowest digests form a random sample.
    """

    def sample_by_digest(target_size: int) -> DataFrame:
        cutoff = min((target_size + 100) * 2**64 // count, 2**64 - 1).to_bytes(8)
        return (
            rows.filter(col("digest") < lit(cutoff))
            .select("digest", "vector")
            .dropDuplicates(["digest"])
        )

    sample_size, holdout_size, list_count = settings.sizes(length, count)
    sample_table = (
        sample_by_digest(sample_size).orderBy("digest").limit(sample_size).toArrow()
    )
    sample = normalize_vectors(_matrix(sample_table["vector"]))
    totals_fn = None
    if (
        required_size := holdout_size + VECTORS_PER_LIST * list_count
    ) > sample_size and list_count > 1:
        training = work.save(
            sample_by_digest(required_size).filter(
                col("digest") >= lit(sample_table["digest"][holdout_size].as_py())
            )
        )
        totals_fn = partial(_aggregate_list_totals, training)
    return Quantizer.fit(sample[holdout_size:], list_count, totals_fn).calibrated(
        sample[:holdout_size], threshold, settings.recall
    )


def _aggregate_list_totals(training: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute the per-list totals for one k-means iteration.

    Each task pre-aggregates its own vectors, and only one row per list is collected to the driver.
    """
    broadcast_centroids = training.sparkSession.sparkContext.broadcast(centroids)

    def to_table(list_ids: np.ndarray, totals: np.ndarray) -> pa.Table:
        return pa.table(
            {"list": list_ids, "totals": _matrix_to_ragged(totals).to_lists()}
        )

    def sum_partition(batches: Batches) -> Batches:
        totals = np.zeros(np.add(broadcast_centroids.value.shape, [0, 1]))
        for batch in split_batches(batches, "vector", _MAX_CELLS_PER_BATCH):
            totals += compute_list_totals(
                normalize_vectors(_matrix(batch["vector"])), broadcast_centroids.value
            )
        nonempty_lists = np.flatnonzero(totals[:, -1])
        yield from to_table(nonempty_lists, totals[nonempty_lists]).to_batches()

    def merge_totals(partial_totals: pa.Table) -> pa.Table:
        return to_table(
            partial_totals["list"][:1],
            _matrix(partial_totals["totals"]).sum(axis=0, keepdims=True),
        )

    schema = "list bigint, totals array<double>"
    summed = (
        map_batches(training.select("vector"), sum_partition, schema)
        .groupBy("list")
        .applyInArrow(merge_totals, schema)
    )
    summed = summed.toArrow()
    result = np.zeros(np.add(centroids.shape, [0, 1]))
    result[summed["list"].to_numpy()] = _matrix(summed["totals"])
    broadcast_centroids.unpersist()
    return result


def _quantize_vectors(distinct: DataFrame, indexes: Broadcast) -> DataFrame:
    """Add each vector's assigned list, PQ codes and probed lists.

    A pair is searched only from the side with the lower list id.
    """

    def quantize_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["vector"].value_lengths()
            for length in lengths.unique().to_pylist():
                group, quantizer = (
                    batch.filter(pc.equal(lengths, length)),
                    indexes.value[length],
                )
                step = max(_MAX_CELLS_PER_BATCH // max(quantizer.centroids.shape), 1)
                yield from (
                    _quantize_batch(group.slice(start, step), quantizer)
                    for start in range(0, len(group), step)
                )

    added_fields = (
        "home bigint, codes binary, error float, rough binary, probes array<bigint>"
    )
    coded = map_batches(
        distinct,
        quantize_batches,
        ", ".join([*map(" ".join, distinct.dtypes), added_fields]),
    )
    return coded.selectExpr("*", "size(vector) AS length", "true AS is_listed")


def _quantize_batch(batch: pa.RecordBatch, quantizer: Quantizer) -> pa.RecordBatch:
    vectors = normalize_vectors(_matrix(batch["vector"]))
    assignments, probe_mask = quantizer.assign(vectors)
    probe_mask &= np.arange(probe_mask.shape[1]) >= assignments[:, None]
    codes, errors = quantizer.encode(vectors, assignments)
    added_columns = {
        "home": assignments,
        "codes": _matrix_to_ragged(codes).to_binary().cast(pa.binary()),
        "error": errors,
        "rough": _matrix_to_ragged(vectors.astype(np.float16))
        .to_binary()
        .cast(pa.binary()),
        "probes": Ragged(
            np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
        ).to_lists(),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | added_columns)


def _filter_to_candidates(coded: DataFrame, hits: DataFrame) -> DataFrame:
    """Keep the vectors that have a candidate, restricting their member and query roles to where they have one."""
    hit_lists = hits.groupBy("digest").agg(collect_set("list").alias("lists"))
    candidates = coded.drop("rough", "probes", "is_listed").join(hit_lists, "digest")
    role_exprs = (
        f"array_remove(lists, {_MEMBER_MARKER}) AS probes",
        f"array_contains(lists, {_MEMBER_MARKER}) AS is_listed",
    )
    return candidates.selectExpr("* EXCEPT (lists)", *role_exprs)


def _tiles(
    coded: DataFrame, members_as: str, settings: IndexSettings, work: Workspace
) -> tuple[DataFrame, GroupedData]:
    """Materialize the vectors and group them into tiles, setting each row's ``is_member`` and ``probes`` per tile.

    The lists in a scope are grouped into bundles of roughly one tile each. A bundle's members and queries are split
    into slices, and every member slice is paired with every query slice. ``members_as`` selects whether members are
    shuffled as ``codes`` or as the full ``vector``.
    """
    max_list_id = F.max(greatest("home", array_max("probes")))
    coded, metrics = work.save_measured(
        coded, count=F.count("*"), last_list=max_list_id
    )
    rows_per_partition = metrics["count"] // int(
        coded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_rows = settings.tile_rows or min(
        max(rows_per_partition, _MIN_TILE_ROWS), _MAX_TILE_ROWS
    )

    def slice_count_sql(count: str, row_width: str) -> str:
        return f"ceil({count} / greatest(least({tile_rows}, {settings.tile_values} div max({row_width})), 1))"

    def with_counts(rows: DataFrame, keys: list[str], **counts: str) -> DataFrame:
        agg_exprs = (expr(count).alias(name) for name, count in counts.items())
        aggregated, group_count = work.save_counted(rows.groupBy(keys).agg(*agg_exprs))
        return salted_join(rows, aggregated, keys, "digest", table_rows=group_count)

    def bundle_id_sql(list_id: str) -> str:
        return f"{list_id} * bundles div {(metrics['last_list'] or 0) + 1}"

    member_width = "length(codes)" if members_as == "codes" else "length"
    bundle_ids = f"transform(if(is_listed, probes || array(home), probes), list -> {bundle_id_sql('list')})"
    rows = with_counts(
        coded, ["scope"], bundles=slice_count_sql("count(*)", member_width)
    )
    rows = rows.selectExpr("*", f"explode(array_distinct({bundle_ids})) AS bundle")
    rows = rows.selectExpr(
        "*", f"is_listed AND bundle = {bundle_id_sql('home')} AS is_home"
    )
    counts = {
        "member_slices": slice_count_sql("count_if(is_home)", member_width),
        "query_slices": slice_count_sql("count(*)", "length"),
    }
    rows = with_counts(rows, ["scope", "bundle"], **counts).filter("member_slices > 0")
    rows = rows.selectExpr(
        "*",
        "if(is_home, pmod(xxhash64(digest), member_slices), -1) AS as_member",
        "pmod(xxhash64(digest), query_slices) AS as_query",
    )
    query_tiles = "transform(sequence(0, member_slices - 1), slice -> (slice AS member_slice, as_query AS query_slice))"
    member_tiles = "transform(sequence(0, query_slices - 1), slice -> (as_member AS member_slice, slice AS query_slice))"
    tile_coords = f"inline(concat({query_tiles}, filter({member_tiles}, tile -> is_home AND tile.query_slice != as_query)))"
    tile_probes = expr(
        f"filter(probes, list -> query_slice = as_query AND bundle = {bundle_id_sql('list')})"
    )
    rows = rows.selectExpr("*", tile_coords).withColumn("probes", tile_probes)

    keys = "scope", "bundle", "member_slice", "query_slice"
    common_columns = (
        "digest",
        "length",
        "home",
        "codes",
        "error",
        "probes",
        "member_slice = as_member AS is_member",
    )
    payload = (
        ["if(size(probes) > 0, rough, NULL) AS rough"]
        if members_as == "codes"
        else ["vector", "first", "copies"]
    )
    return coded, rows.selectExpr(*keys, *common_columns, *payload).groupBy(*keys)


def _screen_candidates(tile: pa.Table, indexes: _Indexes, threshold: float) -> pa.Table:
    """Return ``digest, list`` wherever a row has a candidate. The candidate pairs themselves are not emitted."""
    tile = _sort_by_list(tile)
    query_vectors = (
        Ragged.of_texts(tile["rough"])
        .values.view(np.float16)
        .reshape(-1, tile["length"][0].as_py())
    )
    candidate_filter = _CandidateFilter(tile, query_vectors, indexes, threshold)
    is_member_hit = np.zeros(len(tile), bool)
    hits = {}
    for list_id, blocks in groupby(_iter_blocks(tile), itemgetter(0)):
        is_query_hit = np.zeros(len(tile), bool)
        for _, members, queries in blocks:
            # Skip fully marked blocks: in a dense cluster of near duplicates, the first few blocks mark every row.
            if not (is_member_hit[members].all() and is_query_hit[queries].all()):
                members, queries, _ = candidate_filter.among(list_id, members, queries)
                is_member_hit[members] = is_query_hit[queries] = True
        hits[list_id] = np.flatnonzero(is_query_hit)
    hits[_MEMBER_MARKER] = np.flatnonzero(is_member_hit)
    list_ids = np.repeat(list(hits), list(map(len, hits.values())))
    return pa.table(
        {
            "digest": tile["digest"].take(np.concatenate(list(hits.values()))),
            "list": list_ids,
        }
    )


def _rerank(tile: pa.Table, indexes: _Indexes, threshold: float) -> pa.Table:
    tile = _sort_by_list(tile)
    vectors = normalize_vectors(_matrix(tile["vector"]))
    candidate_filter = _CandidateFilter(
        tile, vectors[Ragged.of_lists(tile["probes"]).lengths > 0], indexes, threshold
    )

    def iter_links() -> Iterator[Links]:
        for members, queries, is_candidate in starmap(
            candidate_filter.among, _iter_blocks(tile)
        ):
            left, right = np.nonzero(is_candidate)
            # For dense clusters, one matrix product is far cheaper than gathering both vectors of each pair.
            if len(left) > 2 * (len(members) + len(queries)):
                similarities = (vectors[members] @ vectors[queries].T)[is_candidate]
            else:
                similarities = np.vecdot(
                    vectors[members[left]], vectors[queries[right]]
                )
            if (is_link := similarities >= threshold).any():
                yield members[left[is_link]], queries[right[is_link]]

    return summarise_tile(tile, iter_links())


def _sort_by_list(tile: pa.Table) -> pa.Table:
    """Sort by assigned list and digest, so that each pair's query precedes its member in exactly one tile."""
    return tile.sort_by([("home", "ascending"), ("digest", "ascending")])


class _CandidateFilter:
    """Prunes a tile's pairs using the members' PQ codes. ``query_vectors`` has one vector per row with probes."""

    def __init__(
        self,
        tile: pa.Table,
        query_vectors: np.ndarray,
        indexes: _Indexes,
        threshold: float,
    ):
        self._asking = query_vectors
        self._quantizer = indexes[query_vectors.shape[1]]
        self._query_numbers = np.cumsum(Ragged.of_lists(tile["probes"]).lengths > 0) - 1
        self._codes = Ragged.of_texts(tile["codes"]).values.reshape(len(tile), -1)
        # By the triangle inequality, a linked query is within radius + quantization error of the decoded member.
        self._bounds = (
            math.sqrt(2 - 2 * threshold) + tile["error"].to_numpy() + _BOUND_SLACK
        ) ** 2

    def among(
        self, list_id: int, members: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the list's members and queries that have a candidate, and a mask of the candidate pairs."""
        query_vectors = self._asking[self._query_numbers[queries]]
        distances = self._quantizer.squared_distances(
            query_vectors, list_id, self._codes[members]
        )
        is_candidate = (distances <= self._bounds[members, None]) & (
            queries < members[:, None]
        )
        member_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        return (
            members[member_mask],
            queries[query_mask],
            is_candidate[member_mask][:, query_mask],
        )


def _iter_blocks(tile: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the list id and the member and query row indices for each list in a tile, in blocks of bounded size."""
    assignments = tile["home"].to_numpy()
    members = np.flatnonzero(tile["is_member"].to_numpy())
    probes = Ragged.of_lists(tile["probes"])
    probe_order = np.argsort(probes.values, kind="stable")
    sides = (members, assignments[members]), (
        probes.owners()[probe_order],
        probes.values[probe_order],
    )
    step = math.isqrt(_MAX_CELLS_PER_BATCH)
    for list_id in np.intersect1d(assignments[members], probes.values).tolist():
        list_rows = (
            rows[slice(*np.searchsorted(list_ids, [list_id, list_id + 1]))]
            for rows, list_ids in sides
        )
        for member_block, query_block in product(
            *(np.split(rows, range(step, len(rows), step)) for rows in list_rows)
        ):
            if query_block[0] < member_block[-1]:
                yield list_id, member_block, query_block


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        Ragged.of_lists(column)
        .values.reshape(len(column), -1)
        .astype(np.float64, copy=False)
    )


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.reshape(-1), np.arange(len(matrix) + 1) * matrix.shape[1])
