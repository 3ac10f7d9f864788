import math

import numpy as np
import pytest
from pyspark.sql.functions import first, struct

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.embedding_dedup import IndexSettings, find_near_duplicates
from tallyhouse.llm.quantizer import VECTORS_PER_LIST, Quantizer, normalize_vectors
from tallyhouse.llm.queries import read_corpus_table, embedding_duplicates
from tallyhouse.sources.tables import literal_table
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def table(spark, vectors, labels):
    return literal_table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def rotate_vectors(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_dedup(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels), 1
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, degree, min_id, node == min_id)
        for node, (min_id, degree) in components.items()
    ]


def test_estimated_distances_are_within_quantization_error_and_prune_most_pairs():
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.standard_normal((3000, 60)))
    quantizer = Quantizer.fit(vectors[:2000], 10)
    held_out = vectors[2000:]
    list_ids, _ = quantizer.assign(held_out)
    codes, errors = quantizer.encode(held_out[list_ids == 3], list_ids[list_ids == 3])
    estimated = np.sqrt(quantizer.squared_distances(held_out, 3, codes))
    exact = np.linalg.norm(held_out[list_ids == 3, None] - held_out, axis=2)
    assert (abs(estimated - exact) <= errors[:, None] + 1e-4).all()
    assert (estimated - errors[:, None] > math.sqrt(2 - 2 * 0.93)).mean() > 0.98


def default_index_metrics(dimension, num_vectors, num_topics):
    """Return the default index's list count, mean number of probed lists and recall at cosine similarity 0.9301."""

    def sample_vectors(size):
        noise = normalize_vectors(rng.standard_normal((size, dimension), np.float32))
        return (
            normalize_vectors(rng.choice(centroids, size) + noise)
            if num_topics
            else noise
        )

    rng = np.random.default_rng(4)
    settings = IndexSettings()
    centroids = normalize_vectors(
        rng.standard_normal((max(num_topics, 1), dimension), np.float32)
    )
    sample_size, holdout_size, num_lists = settings.sizes(dimension, num_vectors)
    index = Quantizer.fit(
        sample_vectors(max(sample_size - holdout_size, VECTORS_PER_LIST * num_lists)),
        num_lists,
    )
    index = index.calibrated(sample_vectors(holdout_size), 0.93, settings.recall)
    left = sample_vectors(3000)
    (left_list, left_probes), (right_list, right_probes) = map(
        index.assign, (left, rotate_vectors(left, np.full(3000, 0.9301), rng))
    )
    hits = np.where(
        left_list <= right_list,
        left_probes[range(3000), right_list],
        right_probes[range(3000), left_list],
    )
    return num_lists, left_probes.sum(axis=1).mean(), hits.mean()


@pytest.mark.parametrize(
    ("length", "count", "topics"),
    [(64, 10**5, 0), (384, 10**6, 50), (768, 1_900_000, 0)],
)
def test_default_index_reaches_high_recall_with_few_probes_on_large_corpus(
    length, count, topics
):
    num_lists, mean_probes, recall = default_index_metrics(length, count, topics)
    assert (
        num_lists == math.isqrt(count)
        and mean_probes < num_lists / 5
        and recall >= 0.98
    )


def test_each_dimension_uses_separate_index_or_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_INDEXED_LENGTHS", 2)
    rng, vectors = np.random.default_rng(5), []
    for dimension, num_pairs in ((40, 400), (130, 300), (90, 200)):
        originals = rng.standard_normal((num_pairs, dimension))
        # The longer vectors differ only in coordinates beyond the most common dimension.
        originals[:, : dimension - 40] = 0
        originals = normalize_vectors(originals)
        near_duplicates = rotate_vectors(originals, np.full(num_pairs, 0.94), rng)
        vectors += (
            np.hstack([originals, near_duplicates]).reshape(-1, dimension).tolist()
        )
    embeddings_df = literal_table(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    duplicates = dict(
        rows(
            find_near_duplicates(embeddings_df).filter("NOT kept"),
            "vec_id",
            "component_id",
        )
    )
    assert all(
        component_id == vec_id - 1 for vec_id, component_id in duplicates.items()
    )
    counts = [
        sum(start <= vec_id < end for vec_id in duplicates)
        for start, end in ((0, 800), (800, 1400), (1400, 1800))
    ]
    assert counts[0] >= 392 and counts[1] >= 294 and counts[2] == 200


def test_full_vectors_are_shuffled_only_for_candidates(spark, monkeypatch):
    def spy_tiles(*args):
        encoded, tiles = original_tiles(*args)
        calls.append(
            (
                encoded.count(),
                tiles.agg(first(struct("*")).alias("row")).select("row.*").columns,
            )
        )
        return encoded, tiles

    calls = []
    original_tiles = embedding_dedup._tiles
    rng = np.random.default_rng(6)
    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    vectors = normalize_vectors(rng.standard_normal((2000, 96)))
    vectors[:30] = rotate_vectors(vectors[30:60], np.full(30, 0.99), rng)
    assert (
        find_near_duplicates(table(spark, vectors, np.zeros(2000, int)))
        .filter("NOT kept")
        .count()
        == 30
    )
    (num_screened, screen_cols), (num_reranked, rerank_cols) = calls
    # Quantized codes only bound the distance, so a few candidates are false positives.
    assert (
        num_screened == 2000
        and 60 <= num_reranked < 80
        and "vector" not in screen_cols
        and "vector" in rerank_cols
    )


def test_recall_of_pairs_just_above_the_threshold_with_a_small_sample(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.standard_normal((3000, 64)))
    cosines = np.where(np.arange(3000) < 2000, 0.9301, 0.9299)
    vectors = np.vstack([originals, 5 * rotate_vectors(originals, cosines, rng)])
    settings = IndexSettings(sample_values=1500 * 64)
    result = find_near_duplicates(
        table(spark, vectors, np.zeros(6000, int)), settings=settings
    )
    duplicates = rows(result.filter("NOT kept"), "vec_id", "component_id")
    assert all(
        component_id == vec_id - 3000 < 2000 for vec_id, component_id in duplicates
    )
    assert len(duplicates) / 2000 >= 0.98


def test_full_recall_with_small_tiles_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(2)
    centroids = normalize_vectors(rng.standard_normal((40, 20)))[
        np.r_[np.zeros(120, int), np.arange(240) % 40]
    ]
    vectors = rotate_vectors(centroids, rng.uniform(0.94, 1, 360), rng)
    vectors = np.vstack([vectors, np.tile(vectors[5], (40, 1))])
    labels = rng.integers(0, 2, 400)
    result = find_near_duplicates(
        table(spark, vectors, labels),
        0.93,
        "label",
        IndexSettings(recall=1, tile_rows=25),
    )
    assert rows(result) == brute_force_dedup(vectors, labels)


@pytest.mark.parametrize(
    "tiles",
    [{"tile_rows": 5000}, {"tile_rows": 700}, {"tile_rows": 5000, "tile_values": 8000}],
)
def test_links_are_independent_of_tile_size_when_list_exceeds_block_size(spark, tiles):
    rng = np.random.default_rng(3)
    centroids = normalize_vectors(rng.standard_normal((200, 16)))[
        np.r_[np.zeros(1600, int), np.arange(400) % 200]
    ]
    vectors = rotate_vectors(centroids, rng.uniform(0.97, 1, 2000), rng)
    embeddings_df = table(spark, vectors, np.zeros(2000, int))
    result = rows(
        find_near_duplicates(
            embeddings_df, settings=IndexSettings(lists=2, recall=1, **tiles)
        )
    )

    adjacency = vectors @ vectors.T >= 0.93
    component_ids = np.arange(2000)
    while (
        (next_ids := np.where(adjacency, component_ids, 2000).min(axis=1))
        < component_ids
    ).any():
        component_ids = next_ids
    assert [row[:3] for row in result] == list(
        zip(range(2000), adjacency.sum(axis=1) - 1, component_ids)
    )


def test_sample_corpus(spark, data_dir):
    records = (
        read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_dedup(
        np.array([row.embedding for row in records]),
        np.array([row.label for row in records]),
    )
    assert rows(embedding_duplicates(spark, data_dir)) == expected


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    records = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    records += [
        (1, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    records += [
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0] * 30, 1),
        (7, [2.0] * 30, 1),
    ]
    embeddings_df = with_clashing_columns(
        literal_table(spark, [*records, (8, [1.0], 1)], EMBEDDING_SCHEMA),
        "id",
        "vector",
        "scope",
    )
    assert rows(find_near_duplicates(embeddings_df, within="label")) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (3, 4, 5)),
        (6, 1, 6, True),
        (7, 1, 6, False),
        *((vec_id, 0, vec_id, True) for vec_id in (8, *range(10, 22))),
    ]


@pytest.mark.parametrize("given", [[], [(1, [0.5], 1)]])
def test_empty_or_single_row_input(spark, given):
    assert rows(
        find_near_duplicates(literal_table(spark, given, EMBEDDING_SCHEMA))
    ) == [(1, 0, 1, True)] * len(given)
