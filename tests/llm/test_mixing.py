import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.llm import prefix_sums
from tallyhouse.llm.mixing import mix_sources, plan_mixture, assign_cyclic_weights
from tallyhouse.llm.prefix_sums import with_prefix_sum
from tallyhouse.llm.queries import source_mixture
from tallyhouse.sources.tables import literal_table
from tests.llm.support import (
    documents,
    uses_python_worker,
    spark_hash,
    with_clashing_columns,
    split_words,
)
from tests.support import rows


def make_corpus(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(doc_specs)],
        "source string",
    )


def make_weights(spark, **weights):
    return literal_table(spark, weights.items(), "source string, weight double")


def reference_targets(sizes, weights, budget):
    """Compute per-source targets, capping each at twice its size and redistributing until none exceeds its cap."""
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source for source in uncapped if scale * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 2 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def test_prefix_sums_respect_bucket_and_row_order(spark, as_if_large):
    df = spark.range(40).selectExpr("id", "if(id % 4 = 0, NULL, 'hot') AS key")
    result = with_prefix_sum(
        df, col("id"), col("key"), [expr("id div 20"), expr("id div 5")], ["id"]
    )
    expected = [
        (n, sum(m for m in range(n) if (m % 4 == 0) == (n % 4 == 0))) for n in range(40)
    ]
    assert rows(result, "id", "before") == expected


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark, {"b": [1], None: [1], "B": [1, 1], "é": [1], "a10": [1], "a2": [1]}
    )
    weights = dict(rows(assign_cyclic_weights(docs, (3, 1, 2))))
    assert weights == {"B": 3, "a10": 1, "a2": 2, "b": 3, "é": 1, None: 2}


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    docs = make_corpus(
        spark, {"small": [10] * 2, "medium": [10] * 20, "large": [10] * 78}
    )
    plan = plan_mixture(
        docs, make_weights(spark, small=3, medium=1, large=2), budget_share=1.5
    )
    # Of the 1,500-word budget, small is capped at 40. A third of the remainder exceeds medium's cap of 400.
    per_source = plan.groupBy("source", "target").agg(
        expr("sum(size * copies)"), F.max("copies")
    )
    assert rows(per_source) == [
        ("large", 1060, 1060, 2),
        ("medium", 400, 400, 2),
        ("small", 40, 40, 2),
    ]
    assert not uses_python_worker(plan)


def test_copy_counts_match_systematic_sampling_per_source(spark, as_if_large):
    sizes = {
        "a": [n * n % 83 for n in range(150)],
        "b": [n % 11 + 40 for n in range(90)],
        "c": [7] * 20,
    }
    docs = make_corpus(spark, sizes)
    weights = {"a": 3, "b": 1, "c": 2}
    seed = (5).to_bytes(4, "little")
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    expected = {}
    for source, target in reference_targets(
        totals, weights, Fraction(3, 2) * sum(totals.values())
    ).items():
        source_docs = [
            (n, len(text) // 2, spark_hash(seed, n))
            for n, text, doc_source in rows(docs)
            if doc_source == source
        ]
        source_docs.sort(
            key=lambda doc: (int(math.log2(doc[1] + 1) * 32), doc[2] % 128, *doc[1:])
        )
        position = Fraction(spark_hash(seed, source.encode()) % 10**9, 10**9)
        for doc_id, _, _ in source_docs:
            expected[doc_id] = math.floor(
                position + Fraction(target, totals[source])
            ) - math.floor(position)
            position += Fraction(target, totals[source])
    plan = plan_mixture(docs, make_weights(spark, **weights), budget_share=1.5, seed=5)
    assert dict(rows(plan, "doc_id", "copies")) == expected and set(
        expected.values()
    ) == {0, 1, 2}


def test_many_null_ids_meet_target_without_skew(
    spark, monkeypatch, most_rows_with_one_lot
):
    monkeypatch.setattr(prefix_sums, "ROWS_PER_CELL", 100)
    plan = plan_mixture(
        documents(spark, [(None, "a b", "web")] * 1000, "source string"),
        make_weights(spark, web=1),
        1.5,
    )
    assert (
        rows(plan.groupBy("copies").count()) == [(1, 500), (2, 500)]
        and most_rows_with_one_lot() == 1
    )


def test_sample_corpus_meets_its_targets(spark, data_dir, sample_texts):
    rows_by_source = defaultdict(list)
    for row in source_mixture(spark, data_dir).collect():
        assert (
            row.size == len(split_words(sample_texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    assert sum(map(len, rows_by_source.values())) == len(sample_texts)
    for source, target in reference_targets(
        sizes, weights, 1.5 * sum(sizes.values())
    ).items():
        source_rows = rows_by_source[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mixture_depends_on_seed_but_not_partitioning(spark, as_if_large):
    docs = make_corpus(spark, {"a": [5] * 200})
    weights = make_weights(spark, a=1)
    sampled_ids = rows(mix_sources(docs, weights, 0.5), "doc_id")
    assert len(sampled_ids) == 100
    assert sampled_ids == rows(mix_sources(docs.repartition(7), weights, 0.5), "doc_id")
    assert sampled_ids != rows(mix_sources(docs, weights, 0.5, seed=1), "doc_id")


def test_edge_case_rows(spark):
    records = [
        (1, None, None),
        (2, "a b", None),
        (2, "a b", None),
        (None, "c " * 200_000, "x"),
        (4, "", "empty"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*records, (5, "d", "unweighted")], "source string"), "target"
    )
    weights = literal_table(
        spark,
        [(None, 1), ("x", 1), ("empty", 1), ("absent", 9)],
        "source string, weight int",
    )
    mixed = mix_sources(docs, weights, budget_share=5)
    assert mixed.columns == docs.columns
    assert Counter(rows(mixed, "doc_id", "size", "target")) == {
        (1, "mine", "mine"): 2,
        (2, "mine", "mine"): 4,
        (None, "mine", "mine"): 2,
    }
    plan = plan_mixture(docs, weights, budget_share=5).filter("doc_id != 2")
    assert rows(plan, "doc_id", "size", "target", "copies", "lot") == [
        (1, 0, 8, 2, "mine"),
        (4, 0, 0, 0, "mine"),
        (5, 1, 0, 0, "mine"),
    ]


def test_empty_input(spark):
    docs = make_corpus(spark, {})
    assert rows(mix_sources(docs, assign_cyclic_weights(docs, (1,)))) == []
