from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.llm import mixing, prefix_sums, sharding
from tests.support import settings


@pytest.fixture(scope="session")
def sample_texts(data_dir: str) -> dict[int, str]:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to three rows so that groups span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.fixture
def most_rows_with_one_lot(monkeypatch: pytest.MonkeyPatch) -> Callable[[], int]:
    """Return a callable that gives the maximum row count per ``lot`` in the latest mixing or sharding call.

    Rows with the same ``lot`` cannot be split across tasks, so this measures skew.
    """

    def spy_with_lots(*args):
        captured_dfs.append(prefix_sums.with_lots(*args))
        return captured_dfs[-1]

    captured_dfs = []
    for module in (mixing, sharding):
        monkeypatch.setattr(module, "with_lots", spy_with_lots)
    return (
        lambda: captured_dfs[-1]
        .groupBy("lot")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
    )
