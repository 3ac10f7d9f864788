"""Test the physical plan properties that queries need to scale to large datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tallyhouse.catalog import named_queries
from tallyhouse.operators import integrity, parties, prefilter
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.plans.file_load import parse_and_validate_lines
from tallyhouse.plans.mart import FACT_TABLE, derive_mart
from tallyhouse.plans.warehouse import derive_warehouse
from tallyhouse.reports import queries as reports
from tallyhouse.reports.datasets import (
    client_view,
    flagged_transactions,
    transactions_view,
)
from tallyhouse.sources.messages import decode_messages
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace
from tallyhouse.sql_twins import build_equivalent_sql
from tests.support import NOW, assert_matches_sql, settings

REPORTS = sorted(
    name
    for name, query in named_queries().items()
    if query.__module__ == reports.__name__
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000
TINY_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_only_equi_joins_and_no_python_udfs(spark, data_root, name):
    plan = explain_plan(getattr(reports, name)(spark, data_root / "sf0.001"))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)


def test_transactions_over_time_scans_one_column_without_joins(spark, data_dir):
    plan = explain_plan(reports.transactions_over_time(spark, data_dir), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<tx_time:timestamp>"]


def test_date_range_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThanOrEqual(tx_time,2025-02-14" in explain_plan(
        reports.net_flow_30d(spark, data_dir), "formatted"
    )


def test_validity_filter_does_not_duplicate_parsing_expressions(spark, data_dir):
    plan = explain_plan(
        decode_messages(Store(spark, data_dir)["topic_messages"]).where("is_valid"),
        "formatted",
    )
    assert (plan.count("from_json("), plan.count("^tx[0-9]+")) == (1, 1)


def test_parser_codegen_stays_below_jit_limit(spark, data_dir):
    store = Store(spark, data_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for parsed_df in (
            parse_and_validate_lines(store["csv_lines"]),
            decode_messages(store["topic_messages"]),
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            r"maxMethodCodeSize:(\d+)",
                            explain_plan(parsed_df, "codegen"),
                        ),
                    )
                )
                < JIT_LIMIT
            )


def test_facts_are_not_shuffled_when_users_exceed_broadcast_limit(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(parties, "MAX_BROADCAST_USERS", 0)
    facts_df = derive_mart(derive_warehouse(Store(spark, data_dir)), NOW)[FACT_TABLE]
    assert re.findall(
        r"Exchange hashpartitioning\(([a-z_]+)", explain_plan(facts_df)
    ) == ["currency_code"]
    assert_matches_sql(
        facts_df, data_dir, build_equivalent_sql("fact_transaction_full")
    )


def test_shuffled_name_lookup_uses_skew_join_for_hot_sender(
    spark, data_dir, as_if_large
):
    warehouse = derive_warehouse(Store(spark, data_dir))
    hot_sender_expr = "if(tx_id % 3 = 0, 7, sender_id) AS sender_id"
    skewed_df = warehouse["transactions"].selectExpr(
        "* EXCEPT (sender_id)", hot_sender_expr
    )
    with settings(spark, TINY_SKEW_LIMITS):
        view_df = transactions_view(
            warehouse.replacing(transactions=skewed_df.repartition(8))
        )
        view_df.collect()
        assert "Join(skew=true) [sender_id" in explain_plan(view_df)


def test_client_view_avoids_currency_shuffle_and_uses_skew_join_for_hot_sender(
    spark, data_dir, as_if_large
):
    warehouse = derive_warehouse(Store(spark, data_dir))
    hot_sender_expr = "if(tx_id % 3 = 0, 7, sender_id) AS sender_id"
    skewed_df = (
        warehouse["transactions"]
        .selectExpr("* EXCEPT (sender_id)", hot_sender_expr)
        .repartition(8)
    )
    with settings(spark, TINY_SKEW_LIMITS):
        view_df = client_view(
            derive_mart(
                warehouse.replacing(transactions=skewed_df), NOW, resolve_parties=False
            )
        )
        view_df.collect()
        assert not re.search(
            r"hashpartitioning\(currency(_key)?#", explain_plan(view_df)
        )
        assert "Join(skew=true) [sender_key" in explain_plan(view_df)


def test_only_flagged_transactions_are_shuffled(spark, data_dir, as_if_large):
    store = Store(spark, data_dir)
    plan = explain_plan(
        flagged_transactions(derive_warehouse(store), store["suspicious_transactions"])
    )
    assert re.search(
        r"hashpartitioning\(transaction_id.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi",
        plan,
    )


@pytest.mark.parametrize("max_hashes", [0, 1000], ids=["Bloom filter", "hashes"])
def test_stored_id_lookup_does_not_shuffle_history(
    spark, data_dir, monkeypatch, max_hashes
):
    monkeypatch.setattr(prefilter, "MAX_HASHES", max_hashes)
    ledger = Store.trial(spark, data_dir).ledger
    ledger.update_id_table()
    batch = IdBatch.saved(
        ledger.read("staged_transactions").limit(100), Workspace(spark)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates_df = batch.candidates_in(
            integrity.prefilter_stored_ids(batch, ledger, Workspace(spark))
        )
        stored_side_plan, _ = explain_plan(candidates_df).split("BroadcastExchange")
        assert "FileScan" in stored_side_plan and "Exchange" not in stored_side_plan
        assert "staged_transactions" not in explain_plan(candidates_df, "formatted")
    assert 100 <= candidates_df.count() < 400


def test_deduplication_uses_skew_join_for_heavily_duplicated_id(spark, as_if_large):
    records_df = spark.range(1, 30_000, numPartitions=8).selectExpr(
        "'tx' || if(id % 3 = 0, 0, id) AS transaction_id",
        "id AS position",
        "uuid() AS text",
        "string(NULL) AS refusal",
    )
    workspace = Workspace(spark)
    batch = IdBatch.saved(records_df, workspace)
    with settings(spark, TINY_SKEW_LIMITS):
        outcomes_df = integrity.with_outcome(
            batch, integrity.find_duplicate_ids(batch, records_df.limit(0), workspace)
        )
        duplicates = [
            row for row in outcomes_df.collect() if row.transaction_id == "tx0"
        ]
        assert [row.position for row in duplicates if row.outcome == "accepted"] == [3]
        assert "Join(skew=true) [transaction_id" in explain_plan(outcomes_df)
