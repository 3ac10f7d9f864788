"""Per-key row counts across multiple tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def count_by_origin(tables: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count rows per key, with one count column per table. Requires one shuffle of partial counts and no join."""
    tagged_dfs = (
        df.selectExpr(*keys, f"{index} AS origin")
        for index, df in enumerate(tables.values())
    )
    count_exprs = (
        expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*count_exprs)
