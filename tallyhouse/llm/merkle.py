"""Merkle tree over a corpus: one root hash for the whole corpus and a short inclusion proof for each document.

Each source has a subtree over its documents, and the subroots are the leaves of a top-level tree. A leaf's position is
the rank of its id in its source's bitmap index, which avoids sorting the documents. A position maps to a *tile* (a
fixed-size subtree) and a slot in it. Each tile is reduced through several levels at once, and its root becomes a node
in the next tier of tiles.

Each leaf tile is stored with the proof of its root. A document's proof is assembled when it is joined to its tile, so
per-document proofs are neither stored nor shuffled. Only built-in Spark operations are used.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.llm import bitmap_index
from tallyhouse.llm.prefix_sums import with_prefix_sum
from tallyhouse.llm.tasks import create_output_folder
from tallyhouse.operators.ranking import numbered
from tallyhouse.operators.skew import with_group_totals
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.workspace import Workspace

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each proof step holds a node's left and right siblings as concatenated hex digests.
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_MAX_SLOTS = 100


@dataclass(frozen=True)
class TreeShape:
    """A leaf is the SHA-256 of a row's ``fields``; an internal node hashes up to ``arity`` concatenated hex digests."""

    fields: Sequence[str] = DOCUMENT_FIELDS
    arity: int = 3

    def __post_init__(self):
        if not 2 <= self.arity <= _MAX_SLOTS or not {"doc_id", "source"} <= set(
            self.fields
        ):
            raise ValueError(
                f"The arity must be from 2 to {_MAX_SLOTS}, and the fields include doc_id and source"
            )

    @property
    def tile_height(self) -> int:
        return max(
            height
            for height in range(_MAX_SLOTS.bit_length())
            if self.arity**height <= _MAX_SLOTS
        )

    @property
    def tile_slots(self) -> int:
        return self.arity**self.tile_height


def write_manifest(
    docs: DataFrame, folder: object, shape: TreeShape = TreeShape()
) -> str | None:
    """Write the manifest of ``docs`` to a new shared folder and return its root hash. The texts are scanned once.

    A null field is serialised as ``-``, and any other as its UTF-8 byte length, a colon and its value. Leaves are
    ordered by ``doc_id`` within a source, and subroots by the bytes of ``source``. While a level has several nodes,
    each group of ``arity`` consecutive nodes is hashed into a parent, including a trailing group of one.

    Edge cases: a null source is a separate source and sorts first. Texts are hashed without truncation. Rows that match
    in all fields are deduplicated into one leaf. If distinct rows share a source and id, the one with the lowest leaf
    hash takes the id's position; the others, and rows with a null id, follow the source's last id in hash order. Other
    columns are ignored. Empty input produces a manifest whose root is None.
    """
    return _write_tree(_build_leaves(docs, shape), folder, shape)


def update_manifest(
    docs: DataFrame,
    old_folder: object,
    folder: object,
    removed: DataFrame | None = None,
) -> str | None:
    """Apply upserts and deletes to an existing manifest, write the result to a new folder and return its root hash.

    The leaves of every ``doc_id`` in ``docs`` or ``removed`` are deleted across all sources, then the rows of ``docs``
    are inserted. The root and proofs match those of :func:`write_manifest` on the updated corpus, but only the new
    texts are scanned. The tree is rebuilt from the leaves, since one insertion shifts all later positions.

    Edge cases: a null id deletes nothing, so rows with one are insert-only. Deleting an unknown id is a no-op, and an
    id in both inputs is upserted. With no changes, the root stays the same. See :func:`write_manifest` for the rest.
    """
    old = _Manifest(docs.sparkSession, old_folder)
    id_dfs = [
        df.selectExpr("bigint(doc_id) AS id")
        for df in (docs, removed)
        if df is not None
    ]
    changed_ids = reduce(DataFrame.union, id_dfs).filter("id IS NOT NULL").distinct()
    with Workspace(docs.sparkSession) as work:
        leaves = work.save(old.leaves())
        # Include the hash in the join key of null-id leaves so that they cannot skew the join.
        key = expr("struct(id, if(id IS NULL, hash, '') AS hash)")
        retained = leaves.join(
            changed_ids.selectExpr("struct(id, '' AS hash) AS key"),
            key == col("key"),
            "left_anti",
        )
        return _write_tree(
            retained.unionByName(_build_leaves(docs, old.shape)), folder, old.shape
        )


def verify_documents(docs: DataFrame, folder: object) -> DataFrame:
    """Verify documents against a manifest, returning ``doc_id, leaf, subroot, root, proof, folded_root, verified``.

    ``leaf`` is the hash recorded for the row's source and id, and ``proof`` lists its siblings on the path to the root.
    ``folded_root`` is recomputed from that proof and the current row, so it equals ``root`` only for an unchanged row.

    Edge cases: a row with no position in the manifest gets nulls except for ``root`` and fails verification. This
    includes a modified row with a null id. Rows that match in all fields are deduplicated. Other columns are ignored.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    folder = SharedPath(docs.sparkSession, folder)
    manifest = json.loads((folder / "manifest.json").read_text())
    shape = TreeShape(**manifest["shape"])
    root = lit(manifest["root"]).cast("string")
    leaves = _build_leaves(docs, shape).distinct()
    bitmaps = _table(spark, folder / "bitmaps")
    if manifest["has_strays"]:
        leaves = leaves.join(
            _table(spark, folder / "strays"), ["group", "hash"], "left"
        )
    proofs = _with_proofs(
        _fill_leaf_positions(leaves, bitmaps), _table(spark, folder / "tiles"), shape
    )
    root_cols = {"root": root, "folded_root": fold_proof(col("hash"), col("proof"))}
    output_cols = (
        "id AS doc_id",
        "recorded AS leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
    )
    return proofs.withColumns(root_cols).selectExpr(
        *output_cols, "coalesce(folded_root = root, false) AS verified"
    )


def find_changes(docs: DataFrame, folder: object) -> DataFrame:
    """Diff a full corpus against its manifest, returning ``source, doc_id, change, old_leaf, new_leaf``.

    ``change`` is ``added``, ``changed`` or ``removed``; inclusion proofs alone cannot detect removals. Unchanged
    documents are omitted. The texts are scanned once, and only their leaves are shuffled.

    Edge cases: a row that moved to another source is reported as removed and added. So is a modified row that was not
    indexed by id (null or duplicate); its id cannot be looked up, so the removal has a null id. If several new rows
    share an id, the one with the lowest leaf hash is reported as changed. Texts are hashed without truncation, rows
    that match in all fields are deduplicated, and other columns are ignored. Empty input reports everything as removed.
    """
    manifest = _Manifest(docs.sparkSession, folder)
    work = Workspace(docs.sparkSession)
    recorded = _slots(manifest.tiles)
    current = work.save(_build_leaves(docs, manifest.shape).distinct())
    removed = manifest.with_ids(recorded.join(current, "hash", "left_anti"))
    return _diff_leaves(removed, current.join(recorded, "hash", "left_anti"), work)


def compare_manifests(
    spark: SparkSession, old_folder: object, new_folder: object
) -> DataFrame:
    """Diff two versions of a corpus like :func:`find_changes`, using only their manifests.

    Tiles with the same root in both are skipped, so editing or appending a few documents expands only a few tiles. An
    insertion or deletion shifts the later leaves of its source, which are then compared individually. Added rows that
    are not indexed by id are also reported with a null id. The manifests may differ in arity, but not in their fields.
    """
    old = _Manifest(spark, old_folder)
    new = _Manifest(spark, new_folder)
    work = Workspace(spark)
    if old.shape.fields != new.shape.fields:
        raise ValueError("The leaves of the two manifests are made of different fields")

    def explode_unmatched_tiles(manifest: _Manifest, other: _Manifest) -> DataFrame:
        return work.save(
            _slots(manifest.tiles.join(other.tiles.select("top"), "top", "left_anti"))
        )

    old_leaves = explode_unmatched_tiles(old, new)
    new_leaves = explode_unmatched_tiles(new, old)
    removed = old_leaves.join(new_leaves, "hash", "left_anti")
    added = new_leaves.join(old_leaves, "hash", "left_anti")
    return _diff_leaves(old.with_ids(removed), new.with_ids(added), work)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, which suffice to verify a document against a published root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


class _Manifest:
    """A stored manifest's ``shape`` and leaf ``tiles``, each with its root (``top``) and start position (``first``)."""

    def __init__(self, spark: SparkSession, folder: object):
        folder = SharedPath(spark, folder)
        manifest = json.loads((folder / "manifest.json").read_text())
        self.shape = TreeShape(**manifest["shape"])
        derived_cols = (
            "element_at(levels, -1)[0] AS top",
            f"tile * {self.shape.tile_slots} AS first",
        )
        self.tiles = _table(spark, folder / "tiles").selectExpr("*", *derived_cols)
        self._bitmaps = _table(spark, folder / "bitmaps")
        self._strays = (
            _table(spark, folder / "strays") if manifest["has_strays"] else None
        )

    def leaves(self) -> DataFrame:
        """Return ``group, id, hash`` for every leaf, as of when the manifest was written."""
        indexed = self.with_ids(_slots(self.tiles)).filter("id IS NOT NULL")
        return (
            indexed
            if self._strays is None
            else indexed.union(self._strays.select("group", "stray_id", "hash"))
        )

    def with_ids(self, leaves: DataFrame) -> DataFrame:
        """Map ``group, position, hash`` to ``group, id, hash``, joining a leaf only to chunks that overlap its tile."""
        slots = self.shape.tile_slots
        end = "before + element_at(ranks, -1)"
        overlapping_tiles = (
            f"explode(sequence(before div {slots}, ({end} - 1) div {slots})) AS tile"
        )
        chunks = self._bitmaps.withColumnRenamed("group", "chunk_group").selectExpr(
            "*", overlapping_tiles
        )
        condition = f"group = chunk_group AND position div {slots} = tile AND position >= before AND position < {end}"
        doc_id = when(isnotnull("chunk"), bitmap_index.select())
        return leaves.join(chunks, expr(condition), "left").select(
            "group", doc_id.alias("id"), "hash"
        )


def _write_tree(leaves: DataFrame, folder: object, shape: TreeShape) -> str | None:
    spark = leaves.sparkSession
    folder = SharedPath(spark, create_output_folder(spark, folder))
    with Workspace(spark) as work:
        leaves, row_count = work.save_counted(leaves)
        bitmaps = _stored(bitmap_index.build_bitmaps(leaves), folder / "bitmaps")
        has_unindexed = (
            bitmaps.agg(F.sum(bitmap_index.cardinality())).first()[0] or 0
        ) < row_count
        if has_unindexed:
            indexed = work.save(
                leaves.filter("id IS NOT NULL")
                .groupBy("group", "id")
                .agg(F.min("hash").alias("hash"))
            )
            unindexed = _stored(
                _position_leaves_without_unique_id(leaves, indexed), folder / "strays"
            )
            nodes = (
                _fill_leaf_positions(indexed, bitmaps)
                .drop("id")
                .unionByName(unindexed.drop("stray_id"))
            )
        else:
            nodes = _fill_leaf_positions(leaves, bitmaps)

        lower_tiers = _build_tiers(nodes, shape, work)
        subroots = numbered(lower_tiers[-1].select("group", "hash"), ["group"])
        subroots = subroots.selectExpr(
            "group AS source_key", "'' AS group", "place - 1 AS position", "hash"
        )
        upper_tiers = _build_tiers(subroots, shape, work)
        root_tile = upper_tiers[-1].selectExpr(
            "*", "hash AS subroot", f"cast(array() AS {_PROOF_TYPE}) AS proof"
        )
        proofs = _with_proofs(
            subroots, _propagate_proofs(root_tile, upper_tiers[:-1], shape), shape
        )
        top_tiles = lower_tiers[-1].join(
            proofs.selectExpr("source_key AS group", "hash AS subroot", "proof"),
            "group",
        )
        _propagate_proofs(top_tiles, lower_tiers[:-1], shape).drop(
            "hash"
        ).write.parquet(str(folder / "tiles"))
        (root,) = root_tile.select("hash").first() or [None]
    (folder / "manifest.json").write_text(
        json.dumps({"root": root, "has_strays": has_unindexed, "shape": asdict(shape)})
    )
    return root


def _slots(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one ``group, position, hash`` row per leaf."""
    leaves = tiles.selectExpr("group", "first", "posexplode(levels[0]) AS (slot, hash)")
    return leaves.selectExpr("group", "first + slot AS position", "hash")


def _diff_leaves(removed: DataFrame, added: DataFrame, work: Workspace) -> DataFrame:
    """Match removed and added leaves by source and id. Unmatchable leaves use their hash as join key to avoid skew."""
    ranked = with_group_totals(
        work.save(added), ["group", "id"], "hash", lowest="min(hash)"
    )
    old = removed.selectExpr(
        "group", "id AS old_id", "coalesce(string(id), hash) AS key", "hash AS old_leaf"
    )
    new = ranked.selectExpr(
        "group",
        "id AS new_id",
        "if(hash = lowest, string(id), hash) AS key",
        "hash AS new_leaf",
    )
    return old.join(new, ["group", "key"], "full").selectExpr(
        "if(group = '', NULL, substr(group, 2)) AS source",
        "coalesce(old_id, new_id) AS doc_id",
        "CASE WHEN old_leaf IS NULL THEN 'added' WHEN new_leaf IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old_leaf",
        "new_leaf",
    )


def _build_leaves(docs: DataFrame, shape: TreeShape) -> DataFrame:
    """Hash each document into a ``group, id, hash`` row, where ``group`` is a non-null key for its source."""
    values = (docs[field].cast("string") for field in shape.fields)
    serialised = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    keys = expr("coalesce('=' || source, '') AS group"), expr("bigint(doc_id) AS id")
    return docs.select(*keys, sha2(concat(*serialised), 256).alias("hash"))


def _fill_leaf_positions(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Fill each missing ``position`` with the rank of the leaf's id in the bitmap index."""
    position = col("position") if "position" in leaves.columns else lit(None)
    chunk = _salt_null_key(when(position.isNull(), expr(bitmap_index.CHUNK)))
    joined = leaves.withColumn("chunk", chunk).join(bitmaps, ["group", "chunk"], "left")
    return joined.select(
        "group", "id", "hash", coalesce(position, bitmap_index.rank()).alias("position")
    )


def _salt_null_key(key: Column) -> Column:
    """Replace a null join key with a per-row salt that matches no chunk or tile, to avoid skew."""
    return coalesce(key, shiftrightunsigned(xxhash64("hash"), 2) + 2**62)


def _position_leaves_without_unique_id(
    leaves: DataFrame, indexed: DataFrame
) -> DataFrame:
    """Return ``group, stray_id, hash, position`` for leaves left out of the index due to a null or duplicate id."""
    unindexed = (
        leaves.selectExpr("group", "id AS stray_id", "hash")
        .distinct()
        .join(indexed, "hash", "left_anti")
    )
    prefixes = [F.left("hash", lit(3)), F.left("hash", lit(6))]
    ranked = with_prefix_sum(
        unindexed,
        lit(1),
        col("group"),
        prefixes,
        ["hash"],
        indexed.groupBy("group").count(),
    )
    return ranked.selectExpr(
        "group", "stray_id", "hash", "coalesce(count, 0) + before AS position"
    )


def _build_tiers(
    nodes: DataFrame, shape: TreeShape, work: Workspace
) -> list[DataFrame]:
    """Build tiers of ``group, tile, levels, hash`` from ``group, position, hash`` until each group has one tile."""
    arity, slots = shape.arity, shape.tile_slots
    level = "element_at(levels, -1)"
    parent = f"sha2(array_join(slice({level}, first, {arity}), ''), 256)"
    parents = f"transform(sequence(1, size({level}), {arity}), first -> {parent})"
    # The first tile of a multi-tile group is always full, so a single node is the group's root only in tile 0.
    append_level = f"(levels, height) -> if(tile = 0 AND size({level}) = 1, levels, array_append(levels, {parents}))"
    ordered_hashes = "transform(sequence(0, size(by_slot) - 1), slot -> by_slot[slot])"
    levels = f"aggregate(sequence(1, {shape.tile_height}), array({ordered_hashes}), {append_level}) AS levels"
    by_slot = expr(
        f"map_from_entries(collect_list(struct(int(position % {slots}), hash))) AS by_slot"
    )

    tiers = []
    while True:
        tiles = nodes.groupBy("group", expr(f"position div {slots} AS tile")).agg(
            by_slot
        )
        tiles = tiles.selectExpr("group", "tile", levels).selectExpr(
            "*", f"{level}[0] AS hash"
        )
        tiles, metrics = work.save_measured(tiles, last_tile=F.max("tile"))
        tiers.append(tiles)
        if not metrics["last_tile"]:
            return tiers
        nodes = tiles.selectExpr("group", "tile AS position", "hash")


def _propagate_proofs(
    tiles: DataFrame, lower_tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Propagate each tile's ``subroot`` and the ``proof`` of its root downwards, and return the lowest tier."""
    for tier in reversed(lower_tiers):
        proofs = _with_proofs(tier.withColumnRenamed("tile", "position"), tiles, shape)
        tiles = proofs.withColumnRenamed("position", "tile").drop("recorded")
    return tiles


def _with_proofs(nodes: DataFrame, tiles: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each node's ``subroot``, its ``proof``, and the hash ``recorded`` at its position."""
    slot = f"int(position % {shape.tile_slots})"
    steps = []
    for height in range(shape.tile_height):
        level = f"get(tile_levels, {height})"
        node_index = f"int({slot} div {shape.arity**height})"
        child_index = f"{node_index} % {shape.arity}"
        left = f"slice({level}, {node_index} - {child_index} + 1, {child_index})"
        right = f"slice({level}, {node_index} + 2, {shape.arity - 1} - {child_index})"
        steps.append(
            f"named_struct('left', array_join({left}, ''), 'right', array_join({right}, ''))"
        )
    proof = (
        f"slice(array({', '.join(steps)}), 1, size(tile_levels) - 1) || proof AS proof"
    )

    tiles = tiles.selectExpr(
        "group", "tile", "levels AS tile_levels", "subroot", "proof"
    )
    keyed_nodes = nodes.withColumn(
        "tile", _salt_null_key(expr(f"position div {shape.tile_slots}"))
    )
    joined = keyed_nodes.join(tiles, ["group", "tile"], "left")
    return joined.selectExpr(
        *nodes.columns, f"get(tile_levels[0], {slot}) AS recorded", "subroot", proof
    )


def _stored(df: DataFrame, path: SharedPath) -> DataFrame:
    df.write.parquet(str(path))
    return _table(df.sparkSession, path)


def _table(spark: SparkSession, path: SharedPath) -> DataFrame:
    return spark.read.parquet(str(path))
