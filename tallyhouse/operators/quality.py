"""Data quality checks. A check passes if it has no failures, and nulls fail only ``not_null``."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.membership import Value, is_in_sql
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.workspace import Workspace


@dataclass(frozen=True)
class Check:
    """A check on one column. ``failing`` is a SQL predicate matching failing rows, or None for cross-row checks."""

    table: str
    column: str
    name: str
    failing: str | None = None
    parent: tuple[str, str] | None = None

    @property
    def counts_values(self) -> bool:
        """Whether failures are counted as distinct values rather than rows."""
        return self.name in ("unique", "accepted_values")

    @property
    def label(self) -> str:
        """The SQL select list that identifies this check in a result."""
        return f"'{self.table}' AS table_name, '{self.column}' AS column_name, '{self.name}' AS check_name"


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check(table, column, "not_null", f"{column} IS NULL") for column in columns]


def unique(table: str, *columns: str) -> list[Check]:
    return [Check(table, column, "unique") for column in columns]


def accepted_values(table: str, column: str, values: Collection[Value]) -> list[Check]:
    return [
        Check(
            table,
            column,
            "accepted_values",
            f"{column} IS NOT NULL AND NOT {is_in_sql(column, values)}",
        )
    ]


def expression_is_true(table: str, column: str, expression: str) -> list[Check]:
    return [Check(table, column, "expression_is_true", f"NOT ({expression})")]


def relationships(
    table: str, column: str, parent_table: str, parent_column: str
) -> list[Check]:
    """Build a referential integrity check: every value must exist in the parent column."""
    return [Check(table, column, "relationships", parent=(parent_table, parent_column))]


def count_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return ``table_name, column_name, check_name, failures`` for every check, including those that pass.

    ``unique`` counts duplicated values, ``accepted_values`` counts distinct invalid values, and the rest count rows.
    All row-level checks on a table share one scan. The others read one column and shuffle only its distinct values.
    """
    partial_counts = []
    for table, table_checks in _group_checks_by_table(checks).items():
        partial_counts.extend(
            _count_table_failures(tables, tables[table], table_checks)
        )
    group_keys = ["table_name", "column_name", "check_name"]
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy(*group_keys)
        .agg(F.sum("failures").alias("failures"))
    )


def run_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> list[Row]:
    """Check all tables in parallel and return the rows of :func:`count_failures`, one per check."""

    def check_table(table_checks: list[Check]) -> list[Row]:
        return count_failures(tables, table_checks).collect()

    results = run_in_parallel(
        spark,
        *(
            partial(check_table, group)
            for group in _group_checks_by_table(checks).values()
        ),
    )
    return list(chain.from_iterable(results))


def find_failing_rows(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], work: Workspace
) -> DataFrame:
    """Return one table's rows once per failed check, with ``table_name``, ``column_name`` and ``check_name``."""
    ((table, _),) = _group_checks_by_table(checks).items()
    df = flagged_df = tables[table]
    conditions = []
    for index, check in enumerate(checks):
        if check.failing:
            conditions.append(check.failing)
            continue
        values_df = (
            _find_orphan_keys(tables, df, check)
            if check.parent
            else _count_values(df, check).filter("uses > 1")
        )
        failing_values_df = work.save(
            values_df.selectExpr(check.column, f"true AS _fails_{index}")
        )
        flagged_df = flagged_df.join(failing_values_df, check.column, "left")
        conditions.append(f"_fails_{index}")
    results_sql = ", ".join(
        f"struct({check.label}, {cond} AS _fails)"
        for check, cond in zip(checks, conditions)
    )
    failing_df = flagged_df.filter(" OR ".join(f"({cond})" for cond in conditions))
    return (
        failing_df.selectExpr(*df.columns, f"inline(array({results_sql}))")
        .filter("_fails")
        .drop("_fails")
    )


def _count_table_failures(
    tables: Mapping[str, DataFrame], df: DataFrame, checks: list[Check]
) -> Iterator[DataFrame]:
    """Yield partial failure counts for one table's checks, to be summed by the caller."""
    yield _count_failing_rows(df, checks)
    if value_checks := [check for check in checks if check.counts_values]:
        yield _list_failing_values(df, value_checks)
    for check in checks:
        if check.parent:
            yield _find_orphan_keys(tables, df, check).selectExpr(
                f"inline(array(struct({check.label}, uses AS failures)))"
            )


def _count_failing_rows(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Count failing rows per check. Checks counted elsewhere get 0, so that every check appears in the result."""
    counts = (
        (
            f"count_if({check.failing})"
            if check.failing and not check.counts_values
            else "0L"
        )
        for check in checks
    )
    results_sql = ", ".join(
        f"struct({check.label}, {count} AS failures)"
        for check, count in zip(checks, counts)
    )
    return df.agg(expr(f"array({results_sql}) AS results")).selectExpr(
        "inline(results)"
    )


def _list_failing_values(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Return one failure per distinct invalid or duplicated value, using a single shuffle for all checks."""
    candidates_sql = ", ".join(
        f"if({check.failing or 'true'}, string({check.column}), NULL)"
        for check in checks
    )
    labels_sql = ", ".join(f"struct({check.label})" for check in checks)
    return (
        df.selectExpr(f"posexplode(array({candidates_sql})) AS (check_no, value)")
        .filter("value IS NOT NULL")
        .groupBy("check_no", "value")
        .count()
        .selectExpr(f"array({labels_sql})[check_no] AS label", "count")
        .filter("count > 1 OR label.check_name != 'unique'")
        .selectExpr("label.*", "1L AS failures")
    )


def _count_values(df: DataFrame, check: Check) -> DataFrame:
    return (
        df.filter(f"{check.column} IS NOT NULL")
        .groupBy(check.column)
        .agg(expr("count(*) AS uses"))
    )


def _find_orphan_keys(
    tables: Mapping[str, DataFrame], df: DataFrame, check: Check
) -> DataFrame:
    parent_table, parent_column = check.parent
    parent_keys_df = tables[parent_table].selectExpr(
        f"{parent_column} AS {check.column}"
    )
    return _count_values(df, check).join(parent_keys_df, check.column, "left_anti")


def _group_checks_by_table(checks: Iterable[Check]) -> dict[str, list[Check]]:
    checks_by_table = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)
    return checks_by_table
