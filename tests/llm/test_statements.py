import duckdb
import pytest

from tallyhouse.llm import queries, statements
from tests.support import sort_rows, rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["similar_documents", "archived_pages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    result_df = query(spark, data_dir)
    expected = connection.sql(statement)
    assert (result_df.columns, rows(result_df)) == (
        expected.columns,
        sort_rows(expected.fetchall()),
    )
