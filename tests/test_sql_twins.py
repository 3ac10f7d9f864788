"""Test every deterministic named query against its equivalent SQL statement."""

import pytest

from tallyhouse.catalog import named_queries
from tallyhouse.domain import DEFAULT_AS_OF
from tallyhouse.plans.refresh import build_mart, build_warehouse
from tallyhouse.plans.warehouse import read_stored_warehouse
from tallyhouse.sources.store import Store
from tallyhouse.sql_twins import build_equivalent_sql
from tests.support import assert_matches_sql, run_duckdb_query, values

QUERIES = named_queries()


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    store = Store.create(spark, tmp_path_factory.mktemp("published"), data_dir)
    build_warehouse(store)
    build_mart(store, read_stored_warehouse(store), DEFAULT_AS_OF)
    return str(store.root)


@pytest.mark.parametrize(
    "name",
    [
        "net_flow_30d",
        "view_client",
        "transactions_dashboard_refresh",
        "previous_day_transactions",
        "top_violators",
    ],
)
def test_reports_from_published_mart_match_sql(spark, data_dir, published, name):
    assert_matches_sql(
        QUERIES[name](spark, published), data_dir, build_equivalent_sql(name)
    )


def test_records_from_csv_files_match_archived_lines(spark, data_dir, tmp_path):
    file_contents_sql = "SELECT file_name, string_agg(line_text, chr(13) || chr(10) ORDER BY line_no) FROM csv_lines GROUP BY 1"
    for file_name, text in run_duckdb_query(data_dir, file_contents_sql).fetchall():
        (tmp_path / file_name).write_bytes(text.encode())
    records_df = QUERIES["csv_read_records"](spark, data_dir, files=str(tmp_path))
    assert_matches_sql(records_df, data_dir, build_equivalent_sql("csv_read_records"))


def test_load_error_log(spark, data_dir):
    errors_df = QUERIES["load_error_log"](spark, data_dir)
    assert_matches_sql(
        errors_df.drop("error_text"),
        data_dir,
        build_equivalent_sql("rejected_file_records"),
    )
    assert all(values(errors_df, "error_text"))
