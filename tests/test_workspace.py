"""Tests for saving intermediate tables to the workspace."""

from tallyhouse.sources.workspace import Workspace
from tests.support import settings, values


def test_small_row_groups_allow_parallel_reads_of_single_partition_output(spark):
    lines = spark.range(20_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS line_text"
    )
    saved = Workspace(spark, row_group_bytes=2**16).save(lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        rows_per_partition = values(
            saved.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
            "count",
        )
    assert sum(rows_per_partition) == 20_000 and max(rows_per_partition) < 5_000
