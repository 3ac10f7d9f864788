"""Projections that avoid re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def evaluate_once(df: DataFrame, *stages: Mapping[str, Column]) -> DataFrame:
    """Add the last stage's columns, evaluating them once per row regardless of downstream use.

    Each stage may reference columns from earlier stages. Those intermediate columns are dropped from the result.

    The optimizer pushes a filter below a projection by inlining the projected expressions into the predicate, which
    repeats expensive work such as parsing. Emitting the columns from a generator blocks this predicate pushdown.
    """
    for columns in stages:
        df = df.withColumns(dict(columns))
    added_cols = ", ".join(name for columns in stages for name in columns)
    output_cols = ", ".join(stages[-1])
    return df.selectExpr(
        f"* EXCEPT ({added_cols})", f"inline(array(struct({output_cols})))"
    )
