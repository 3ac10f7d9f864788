"""Exact decimal arithmetic for monetary amounts, with no floating-point values or currency conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts using a decimal type wide enough to avoid overflow."""
    column = col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast(TOTAL_TYPE))
