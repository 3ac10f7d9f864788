"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def packed(df: DataFrame, **input_columns: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and select ``input_columns`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in input_columns.items())
    )


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_columns``, which replace any columns of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )
