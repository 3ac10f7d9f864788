"""Tests for first-come, first-served resolution of multi-key conflicts against a sequential reference."""

import random

import pytest

from tallyhouse.operators import first_come
from tallyhouse.plans.master_data import append_master_rows
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import Workspace
from tests.support import new_store, rows, values


def reference_rejected_claimants(requested_keys):
    claimed_keys = set()
    for claimant, keys in enumerate(requested_keys):
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
        else:
            yield claimant


@pytest.mark.parametrize("claims_per_task", [151, 10_000])
def test_iterative_conflict_resolution_matches_sequential_reference(
    spark, monkeypatch, claims_per_task
):
    monkeypatch.setattr(first_come, "CLAIMS_PER_TASK", claims_per_task)
    rng = random.Random(3)
    conflict_chain = [[number, number + 1] for number in range(150)]
    requested_keys = [
        rng.choices(range(140, 400), k=rng.randint(1, 4)) for _ in range(300)
    ] + conflict_chain
    claims = [
        (claimant, f"key {key}")
        for claimant, keys in enumerate(requested_keys)
        for key in keys
    ]
    rejected = first_come.find_losing_claimants(
        literal_table(spark, claims, "claimant bigint, key string"), Workspace(spark)
    )
    assert values(rejected, "claimant") == list(
        reference_rejected_claimants(requested_keys)
    )


def test_hot_key_conflicts_are_resolved_by_aggregation_alone(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(first_come, "_losers_among_earliest")
    # The first row's currency_id already exists, so it is rejected and does not claim the currency code.
    columns = (
        "id AS delivery_id",
        "id + 4 AS currency_id",
        "'JPY' AS currency_code",
        "'Yen' AS currency_name",
    )
    outcomes = append_master_rows(
        new_store(spark, tmp_path),
        "currencies",
        spark.range(100_000).selectExpr(*columns),
    )
    assert rows(
        outcomes.filter("outcome != 'duplicate_code'"), "delivery_id", "outcome"
    ) == [
        (0, "duplicate_id"),
        (1, "accepted"),
    ]
