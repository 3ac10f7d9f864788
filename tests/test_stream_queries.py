"""Tests for streaming queries with partly unspecified output, comparing the deterministic columns with SQL."""

from collections import Counter
from datetime import datetime

from tallyhouse.catalog import named_queries
from tallyhouse.sql_twins import build_equivalent_sql, with_dependencies
from tests.support import assert_matches_sql, run_duckdb_query, rows

QUERIES = named_queries()


def test_stream_dead_letters(spark, data_dir):
    dead_letters_df = QUERIES["stream_dead_letters"](spark, data_dir)
    assert_matches_sql(
        dead_letters_df.drop("error_text", "sent_at"),
        data_dir,
        build_equivalent_sql("rejected_messages"),
    )
    assert all(
        error_text and datetime.fromisoformat(sent_at)
        for error_text, sent_at in rows(dead_letters_df, "error_text", "sent_at")
    )


def test_stream_load_audit(spark, data_dir):
    totals_sql = """-- uses: stream_load
        SELECT 2 AS source_system_id, 'stream_loading' AS load_mode, 3 AS loads, count(*) AS total_rows,
               count(*) FILTER (outcome = 'accepted') AS approved_rows, total_rows - approved_rows AS rejected_rows,
               sum(violations) AS suspicious_cases
        FROM stream_load"""
    assert_matches_sql(
        QUERIES["stream_load_audit"](spark, data_dir),
        data_dir,
        with_dependencies(totals_sql),
    )


def test_stream_backlog_drain(spark, data_dir):
    audit_df = QUERIES["stream_backlog_drain"](spark, data_dir)
    assert_matches_sql(
        audit_df.drop("load_id"), data_dir, build_equivalent_sql("backlog_flushes")
    )
    ((max_stored_load_id,),) = run_duckdb_query(
        data_dir, "SELECT max(load_id) FROM loading_processes"
    ).fetchall()
    load_ids = [
        max_stored_load_id,
        *(load_id for _, load_id in rows(audit_df, "flush_no", "load_id")),
    ]
    assert load_ids == sorted(set(load_ids))


def test_concurrent_file_and_stream_load(spark, data_dir):
    candidates_sql = """-- uses: judged(file_records), judged(message_records)
        SELECT transaction_id, 'file', amount, outcome FROM judged_file_records WHERE refusal IS NULL
        UNION ALL SELECT transaction_id, 'stream', amount, outcome FROM judged_message_records WHERE refusal IS NULL"""
    candidate_rows = run_duckdb_query(
        data_dir, with_dependencies(candidates_sql)
    ).fetchall()
    stored_rows = rows(QUERIES["concurrent_file_and_stream_load"](spark, data_dir))
    assert [(row[0], row[3] + 1) for row in stored_rows] == sorted(
        Counter(row[0] for row in candidate_rows).items()
    )
    assert {row[:3] for row in stored_rows} <= {
        row[:3] for row in candidate_rows if row[3] == "accepted"
    }


def test_smaller_flush_size_produces_more_flushes_and_same_result(
    spark, data_dir, saved_tables
):
    assert_matches_sql(
        QUERIES["stream_load"](spark, data_dir, flush_size=800),
        data_dir,
        build_equivalent_sql("stream_load"),
    )
    assert sum("payload" in columns for columns in saved_tables) == 5
