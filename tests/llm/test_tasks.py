from pathlib import Path
from urllib.parse import urlparse

from tallyhouse.llm.tasks import ship_package
from tallyhouse.sources.workspace import scratch_scope


def test_shipped_package_survives_scratch_scope_cleanup(spark):
    ship_package.cache_clear()
    with scratch_scope(spark):
        ship_package(spark)
    file_uris = spark.sparkContext.listFiles
    assert file_uris and all(Path(urlparse(uri).path).exists() for uri in file_uris)
    assert spark.range(10).repartition(2).count() == 10
