"""Parses transaction CSV files using each file's own header, and writes files in the same format."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, transform

from tallyhouse.domain import (
    FILE_POSITION,
    RAW_COLUMNS,
    RECORD_FIELDS,
    TRANSACTION_COLUMNS,
)
from tallyhouse.functions.csv_text import split_fields, unquote
from tallyhouse.functions.dates import ISO_FORMAT
from tallyhouse.operators.projection import evaluate_once
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.sources.csv_lines import LINES_PER_BLOCK, assign_blocks
from tallyhouse.sources.workspace import Workspace


def parse_records(
    lines: DataFrame,
    lines_per_block: int = LINES_PER_BLOCK,
    work: Workspace | None = None,
) -> DataFrame:
    """Parse ``file_name, line_no, line_text`` rows into records with one ``raw_`` string column per field.

    Empty lines are skipped. The first non-empty line of a file is its header, and ``line_number`` starts at 2 for the
    records after it. Columns are matched by exact name, in any order; for duplicate names, the last is used. Empty or
    missing fields become null. ``has_surplus`` flags records with more fields than the header.

    Lines already numbered by the reader are not re-sorted. Other input is sorted per block, never per file.
    """
    block_keys = ["file_name", "block"]
    is_numbered = "line_in_block" in lines.columns
    non_empty_lines = lines if is_numbered else assign_blocks(lines, lines_per_block)
    file_window = "OVER (PARTITION BY file_name ORDER BY block)"
    block_layouts = (
        non_empty_lines.groupBy(*block_keys)
        .agg(
            expr("count(*) AS lines"), expr("min_by(line_text, line_no) AS first_line")
        )
        .selectExpr(
            *block_keys,
            f"sum(lines) {file_window} - lines AS lines_before",
            f"first(first_line) {file_window} AS line_text",
        )
        .select(*block_keys, "lines_before", _parse_header_names())
        .selectExpr(
            "* EXCEPT (names)",
            "size(names) AS width",
            *(
                f"int(size(names) - nullif(array_position(reverse(names), '{f}'), 0)) AS {f}_at"
                for f in RECORD_FIELDS
            ),
        )
    )
    if is_numbered:
        block_layouts = broadcast_if_small(
            *(work or Workspace(lines.sparkSession)).save_counted(block_layouts)
        )
    numbered_lines = non_empty_lines.join(block_layouts, block_keys).selectExpr(
        "*", "lines_before + line_in_block AS line_number"
    )
    records = numbered_lines.filter("line_number > 1")
    return evaluate_once(records, *_bind_fields()).select(
        *FILE_POSITION, *RAW_COLUMNS, "has_surplus"
    )


def write_csv(transactions: DataFrame, path: object) -> None:
    """Write transactions, without validation, as UTF-8 CSV that the file loader can read. ``path`` must not exist."""
    transactions.select(*TRANSACTION_COLUMNS).toDF(*RECORD_FIELDS).write.csv(
        str(path),
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        timestampFormat=ISO_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


@cache
def _parse_header_names() -> Column:
    return transform(split_fields(col("line_text")), unquote).alias("names")


@cache
def _bind_fields() -> list[dict[str, Column]]:
    raw_values = {
        column: unquote(get("fields", f"{field}_at"))
        for field, column in zip(RECORD_FIELDS, RAW_COLUMNS)
    }
    return [
        {"fields": split_fields(col("line_text"))},
        {**raw_values, "has_surplus": expr("size(fields) > width")},
    ]
