"""SQL predicates that test a column for membership in a list of values."""

import re
from collections.abc import Collection
from datetime import date
from itertools import batched, pairwise

from tallyhouse.session import MAX_PUSHED_VALUES

Value = str | int | date

# A longer predicate would make the scan's generated code too large to compile.
MAX_NUMBER_RANGES = 64


def is_in_sql(column: str, values: Collection[Value]) -> str:
    """Build a SQL ``IN`` predicate for a column. Spark evaluates long lists as a hash set lookup.

    ``Column.isin`` makes one JVM call per value, which takes seconds for thousands of values.
    """
    return (
        f"{column} IN ({', '.join(map(_to_sql_literal, values))})"
        if values
        else "false"
    )


def is_in_lists_sql(column: str, values: Collection[Value]) -> str:
    """Like :func:`is_in_sql`, but batched so each value is pushed down to Parquet's page index and filters."""
    predicates = [
        is_in_sql(column, batch) for batch in batched(sorted(values), MAX_PUSHED_VALUES)
    ]
    return f"({' OR '.join(predicates)})" if predicates else "false"


def is_in_ranges_sql(column: str, values: Collection[int]) -> str:
    """Like :func:`is_in_sql`, but with range predicates that let Parquet skip the largest gaps between values.

    For a plain ``IN`` list longer than ``MAX_PUSHED_VALUES``, only the minimum and maximum are pushed down.
    """
    if not (sorted_values := sorted(set(values))):
        return "false"
    indices_by_gap_desc = sorted(
        range(1, len(sorted_values)),
        key=lambda i: sorted_values[i - 1] - sorted_values[i],
    )
    boundaries = [
        0,
        *sorted(indices_by_gap_desc[: MAX_NUMBER_RANGES - 1]),
        len(sorted_values),
    ]
    ranges = (
        f"{column} >= {sorted_values[start]} AND {column} <= {sorted_values[end - 1]}"
        for start, end in pairwise(boundaries)
    )
    return f"({is_in_sql(column, sorted_values)} AND ({' OR '.join(ranges)}))"


def _to_sql_literal(value: Value) -> str:
    if isinstance(value, str):
        # Also escape braces, since Spark substitutes ${...} variables even inside string literals.
        return "'" + re.sub(r"['\\{]", r"\\\g<0>", value) + "'"
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
