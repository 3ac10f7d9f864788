import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import (
    BlockingSettings,
    IncidenceMatrix,
    drop_near_duplicates,
    jaccard_join,
)
from tallyhouse.llm.queries import similar_documents
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import rows, settings


def brute_force_dedup(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(a, b):
        is_candidate = a and denominator * min(len(a), len(b)) >= numerator * max(
            len(a), len(b)
        )
        return is_candidate and denominator * (overlap := len(a & b)) >= numerator * (
            len(a) + len(b) - overlap
        )

    components = reference_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_threshold(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), *components[doc_id])
        for doc_id in sorted(shingles)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts by randomly editing earlier members, using a small vocabulary and a shared suffix."""
    rng, texts = random.Random(seed), []
    for size in (2, 3, 5, 12, 70):
        cluster = [rng.choices("abcdefghijkl", k=rng.randint(4, 60))]
        while len(cluster) < size:
            words, position = list(rng.choice(cluster)), rng.randrange(60)
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "abcxyzABC", k=rng.randint(0, 2)
            )
            cluster.append(words)
        texts += [" ".join(words + generate_words(0, 15)) for words in cluster]
    rng.shuffle(texts)
    return {7 * i - 100: text for i, text in enumerate(texts + EDGE_CASE_TEXTS)}


@pytest.mark.parametrize("density", [0.0, 0.02, 0.1, 0.7])
def test_sparse_product_matches_dense_product(density):
    dense = np.random.default_rng(0).random((90, 400)) < density
    matrix = IncidenceMatrix.of(
        Ragged(np.nonzero(dense)[1], lengths_to_offsets(dense.sum(axis=1)))
    )
    is_odd = np.arange(90) % 2 == 1
    expected = dense[is_odd].astype(int) @ dense[~is_odd].T.astype(int)
    assert np.array_equal(
        matrix.only(is_odd).times_transposed(matrix.only(~is_odd)), expected
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 1.0), (2, 0.35)]
)
def test_small_bands_and_tiles_match_brute_force(spark, as_if_large, width, threshold):
    texts = generate_near_duplicates(width)
    result = jaccard_join(
        documents(spark, texts.items()),
        width,
        threshold,
        BlockingSettings(band_bytes=2000, tile_rows=16),
    )
    assert rows(result) == brute_force_dedup(texts, width, threshold)


def test_stripes_span_multiple_bands_only_after_each_task_has_several_stripes():
    shapes = [
        BlockingSettings(band_bytes=100).bands_and_stripes(size, partitions=10)
        for size in (1, 5000, 50_000, 1_600_000)
    ]
    assert shapes == [(1, 1), (50, 50), (500, 80), (16_000, 1000)]


def test_fewer_stripes_than_bands_give_the_same_links(spark):
    texts = generate_near_duplicates(7)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result = jaccard_join(
            documents(spark, texts.items()), 3, 0.9, BlockingSettings(band_bytes=50)
        )
        assert rows(result) == brute_force_dedup(texts, 3, 0.9)


@pytest.mark.parametrize("keys_at_once", [1, 2, 100])
def test_frequency_levels_are_independent_of_batch_size(monkeypatch, keys_at_once):
    monkeypatch.setattr(jaccard, "_KEYS_AT_ONCE", keys_at_once)
    keys = [
        np.array(band_keys, np.uint32).tobytes()
        for band_keys in ([7, 8, 2**32 - 1], [9, 7])
    ]
    stripe = pa.table(
        {
            "origin": [0, 1],
            "stripe": [5, 5],
            "keys": keys,
            "counts": [bytes([1, 1, 2]), bytes([1, 3])],
        }
    )
    assert jaccard._compute_frequency_levels(stripe)["levels"].to_pylist() == [
        bytes([8, 0, 4]),
        bytes([0, 8]),
    ]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.6)])
def test_components_are_the_same_without_counting_links(spark, width, threshold):
    texts = generate_near_duplicates(10 + width)
    result = jaccard_join(
        documents(spark, texts.items()),
        width,
        threshold,
        BlockingSettings(tile_rows=5),
        count_links=False,
    )
    assert rows(result) == [
        row[:3] for row in brute_force_dedup(texts, width, threshold)
    ]


def test_dense_cluster_is_connected_with_low_replication_across_tiles(
    spark, monkeypatch
):
    def spy_link_classes(members, summaries, workspace):
        summary_counts.append(summaries.count())
        return original_link_classes(members, summaries, workspace)

    summary_counts = []
    original_link_classes = jaccard.link_classes
    text = " ".join(generate_words(0, 100))
    monkeypatch.setattr(jaccard, "link_classes", spy_link_classes)
    docs = documents(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(3000)])
    result = jaccard_join(
        docs, blocking=BlockingSettings(tile_rows=50), count_links=False
    )
    assert rows(result.groupBy("component_id").count()) == [(0, 3000)]
    assert summary_counts[0] < 3100


def test_sample_corpus(spark, data_dir, sample_texts):
    assert rows(similar_documents(spark, data_dir)) == brute_force_dedup(
        sample_texts, 3, 0.9
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(102)]
    # Sets of 100, 90, 81 and 72 shingles, each a subset of the previous one.
    docs = documents(
        spark,
        [
            (doc_id, " ".join(words[: size + 2]))
            for doc_id, size in enumerate((100, 90, 81, 72))
        ],
    )
    assert rows(jaccard_join(docs, 3, 0.9)) == [
        (0, 100, 0, 1),
        (1, 90, 0, 2),
        (2, 81, 0, 1),
        (3, 72, 3, 0),
    ]


def test_edge_case_rows(spark):
    words = generate_words(5, 150_000)
    records = [
        (None, "same"),
        (2, "same"),
        (2, "same"),
        (3, "SAME"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    records += [
        (7, " ".join(words)),
        (8, " ".join(words[:-9])),
        *((doc_id, "many copies") for doc_id in range(10, 2010)),
    ]
    docs = with_clashing_columns(
        documents(spark, records), "band", "component_id", "place"
    )
    result = jaccard_join(docs).cache()
    assert rows(result.filter("doc_id >= 10").drop("doc_id").distinct()) == [
        (1, 10, 1999)
    ]
    assert rows(result.filter("doc_id IS NULL OR doc_id < 10")) == [
        (None, 1, None, 0),
        (2, 1, 2, 1),
        (2, 1, 2, 1),
        (3, 1, 2, 1),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 0, 6, 0),
        (7, 149_996, 7, 1),
        (8, 149_987, 7, 1),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "component_id") == [
        (doc_id, "mine") for doc_id in (None, 2, 4, 5, 6, 7, 10)
    ]


def test_heavily_repeated_rows_are_deduplicated_before_banding(spark, monkeypatch):
    def spy_profiles(texts, join, partitions):
        row_counts.append(texts.count())
        return original_profiles(texts, join, partitions)

    row_counts = []
    original_profiles = jaccard._profiles
    text = " ".join(generate_words(0, 100))
    monkeypatch.setattr(jaccard, "_profiles", spy_profiles)
    monkeypatch.setattr(jaccard, "_REPEATS_AT_ONCE", 100)
    docs = documents(
        spark,
        [
            *[(2, text)] * 301,
            *[(None, text)] * 200,
            (1, f"{text} more"),
            *[(3, None)] * 2,
        ],
    )
    result = jaccard_join(docs, blocking=BlockingSettings(band_bytes=20_000))
    assert rows(result.groupBy(result.columns).count()) == [
        (None, 96, None, 0, 200),
        (1, 97, 1, 1, 1),
        (2, 96, 1, 1, 301),
        (3, 0, 3, 0, 2),
    ]
    assert row_counts == [4]


@pytest.mark.parametrize("given", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, given):
    assert rows(jaccard_join(documents(spark, given))) == [(1, 0, 1, 0)] * len(given)


def test_remaining_columns_break_ties_on_id_and_text(spark):
    docs = documents(
        spark,
        [(1, "the same", source) for source in ("news", "books", "web")],
        "source string",
    )
    assert rows(drop_near_duplicates(docs.repartition(3))) == [(1, "the same", "books")]
