"""Build connected components from the links found by tiled similarity joins.

Rows with the same ``digest`` are exact duplicates, so only one representative is compared. Instead of emitting pairs, a
tile emits each linked row's local link count and component root, so its output never has more rows than its input.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.components import connected_components
from tallyhouse.operators.graph.kernels import compute_component_labels
from tallyhouse.operators.skew import lazy_salted_join, with_group_totals
from tallyhouse.sources.workspace import Workspace

TILE_SUMMARY_SCHEMA = "digest binary, first bigint, root bigint, n_links bigint"

# A batch of links, as parallel arrays of left and right row indices.
Links = tuple[np.ndarray, np.ndarray]


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct ``id, digest`` pairs with the minimum id (``first``) and id count (``copies``) per digest."""
    return with_group_totals(
        df.select("id", "digest").distinct(),
        ["digest"],
        "id",
        first="min(id)",
        copies="sum(1)",
    )


def summarise_tile(tile: pa.Table, link_batches: Iterable[Links]) -> pa.Table:
    """Compute link counts and component roots for a tile (``digest, first, copies``), one batch of links at a time."""
    copies = tile["copies"].to_numpy()
    first_ids = tile["first"].to_numpy()
    n_links = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for left, right in link_batches:
        n_links += np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = compute_component_labels(len(tile), roots[left], roots[right])[roots]
    linked_rows = np.flatnonzero(n_links)
    columns = [
        tile["digest"].take(linked_rows),
        first_ids[linked_rows],
        first_ids[roots[linked_rows]],
        n_links[linked_rows].astype(np.int64),
    ]
    return pa.table(columns, ["digest", "first", "root", "n_links"])


def link_classes(
    members: DataFrame, summaries: DataFrame, work: Workspace
) -> DataFrame:
    """Return ``id, digest, n_links, component_id`` for each row of :func:`group_exact_duplicates`.

    Exact duplicates count as linked to each other.
    """
    summaries = work.save(summaries)
    labels = connected_components(
        summaries.filter("first != root").selectExpr("first AS src", "root AS dst"),
        work,
    )
    components = with_group_totals(
        labels, ["label"], "node", lowest="min(node)"
    ).selectExpr("node AS first", "lowest")
    link_counts = summaries.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    representatives = (
        members.filter("id = first")
        .join(components, "first", "left")
        .join(link_counts, "digest", "left")
    )
    result_exprs = (
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(lowest, first) AS component_id",
    )
    return lazy_salted_join(
        members.select("id", "digest"),
        representatives.selectExpr("digest", *result_exprs),
        "digest",
        "id",
    )
