"""Test distributed row numbering, running totals, pagination, the ID prefilter and salted joins."""

import random

import pytest
from pyspark.sql.functions import desc

from tallyhouse.operators import prefilter, ranking
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.tables import literal_table
from tests.support import rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 4 = 0, id, 500) AS hot")
    expected = sorted(rows(df), key=lambda row: (-row[1], row[0]))
    numbered_df = ranking.numbered(df, [desc("hot"), "id"])
    assert rows(numbered_df, "place", "id", "hot") == [
        (row_num, *row) for row_num, row in enumerate(expected, start=1)
    ]


def test_row_numbering_handles_empty_input(spark):
    assert rows(ranking.numbered(spark.range(0), ["id"])) == []


def test_running_totals_include_ties_and_carry_across_partitions(spark):
    rng = random.Random(5)
    data = [
        (rng.randint(0, 60), rng.choice("aaaaabbbc"), rng.randint(-9, 9))
        for _ in range(200)
    ]
    sorted_table = ranking.SortedTable(
        literal_table(spark, data, "at int, kind string, n int"), ["at"]
    )
    expected = [
        (
            at,
            kind,
            n,
            sum(r[2] for r in data if r[0] <= at),
            sum(r[2] for r in data if r[0] <= at and r[1] == kind),
        )
        for at, kind, n in data
    ]
    totals_df = sorted_table.running_totals(
        overall=ranking.SumOf("n"), own=ranking.SumOf("n", within=["kind"])
    )
    assert rows(totals_df) == sorted(expected)


@pytest.mark.parametrize("max_top_rows", [10, 1000], ids=["deep page", "shallow page"])
def test_last_page_is_partial_and_includes_total_count(
    spark, monkeypatch, max_top_rows
):
    monkeypatch.setattr(ranking, "MAX_TOP_ROWS", max_top_rows)
    assert rows(ranking.page(spark.range(22), [desc("id")], 3, 10)) == [
        (0, 22, 22),
        (1, 21, 22),
    ]


def test_ties_share_a_rank(spark):
    counts_df = literal_table(
        spark, zip("abcde", [5, 5, 3, 1, 1]), "name string, n bigint"
    )
    assert rows(ranking.top_with_ties(counts_df, "n", 2, "rank"), "name", "rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]
    assert rows(ranking.top_groups_by_count(counts_df, "n", ["name"], 4)) == list(
        zip("abcd", [5, 5, 3, 1], range(1, 5))
    )
    assert values(ranking.with_percentile_rank(counts_df, "n"), "percentile_rank") == [
        0.3,
        0.3,
        0.6,
        0.9,
        0.9,
    ]


@pytest.mark.parametrize(
    ("max_hashes", "max_words", "most_kept"),
    [(1000, 1000, 1000), (0, 1000, 2000), (0, 10, 50_000)],
    ids=["hashes", "bloom filter", "saturated"],
)
def test_prefilter_has_no_false_negatives(
    spark, monkeypatch, max_hashes, max_words, most_kept
):
    monkeypatch.setattr(prefilter, "MAX_HASHES", max_hashes)
    monkeypatch.setattr(prefilter, "MAX_WORDS", max_words)
    df = spark.range(50_000).selectExpr("id", "'tx' || id AS transaction_id")
    candidate_ids = values(
        prefilter.IdBatch.of(df.filter("id % 50 = 0")).candidates_in(df), "id"
    )
    assert set(range(0, 50_000, 50)) <= set(candidate_ids)
    assert len(candidate_ids) == len(set(candidate_ids)) <= most_kept


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    facts_df = spark.range(4000).selectExpr(
        "id", "nullif(if(id % 4 = 0, id % 400, 7), 0) AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(facts_df, lookup_df, "key", spread_by="id", how=how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    assert (
        len(
            {
                partition_id
                for key, partition_id in rows(joined_df, "key", "spark_partition_id()")
                if key == 7
            }
        )
        >= 3
    )
