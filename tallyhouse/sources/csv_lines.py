"""Reads CSV files in parallel as numbered lines, with support for line breaks inside quoted fields.

Spark's CSV reader provides no line numbers, applies one file's header to all files, and reads each file in a single
task in multiline mode. This module instead reads files as text splits and reassembles the few multiline records
afterwards.
"""

import os.path
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    last,
    max_by,
    when,
)

from tallyhouse.functions.csv_text import ends_inside_quotes
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.workspace import Workspace

# A record is held as a single value in one task. Larger records fail the job instead of being truncated or split.
MAX_RECORD_BYTES = 256 * 2**20
# Maximum block size when lines have to be sorted in order to be numbered.
LINES_PER_BLOCK = 16_384

_PLAIN_PATH = "replace(url_decode(replace(uri, '+', '%2B')), ':///', ':/')"
_STRIP_LINE_ENDING_SQL = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text) AS line_text"
_BLOCK_KEYS = ["file_name", "block"]
_NUMBERED_LINE_COLUMNS = ["file_name", "line_no", "line_text", "block", "line_in_block"]


class RecordTooLargeError(ValueError):
    pass


def is_archive(path: object) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to a canonical, percent-decoded form."""
    return unquote(uri).replace(":///", ":/")


def read_lines(
    spark: SparkSession, path: object, work: Workspace | None = None
) -> DataFrame:
    """Read the files at ``path`` as ``file_name, line_no, line_text``, with one row per header or record.

    ``path`` is a file, directory or glob. A path ending in ``.parquet`` is an archive that already has this schema and
    may also contain empty lines. ``line_no`` orders the lines within a file but is not consecutive. File names are
    relative to the files' common parent directory.
    """
    if is_archive(path):
        return spark.read.schema(SCHEMAS["csv_lines"]).parquet(str(path))
    text = spark.read.text(str(path), lineSep="\n")
    common_prefix = os.path.commonprefix([plain_path(uri) for uri in text.inputFiles()])
    return _build_logical_lines(
        text, common_prefix.rfind("/") + 1, work or Workspace(spark)
    )


def read_files(
    spark: SparkSession, patterns: Sequence[str], work: Workspace
) -> DataFrame:
    """Read a list of files like :func:`read_lines`, using each file's full :func:`plain_path` as its name."""
    return _build_logical_lines(
        spark.read.text(list(patterns), lineSep="\n", recursiveFileLookup=True), 0, work
    )


def assign_blocks(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Drop empty lines, then add each line's ``block`` within its file and its 1-based ``line_in_block``."""
    non_empty_lines = lines.filter("line_text != ''").selectExpr(
        "*", f"line_no div {lines_per_block} AS block"
    )
    return non_empty_lines.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY file_name, block ORDER BY line_no) AS line_in_block",
    )


def _build_logical_lines(
    text: DataFrame, prefix_length: int, work: Workspace
) -> DataFrame:
    """Return one row per header or record, in the same format as :func:`assign_blocks`.

    File splits serve as blocks, and their lines are numbered during the scan. Text is therefore shuffled only for files
    with multiline records. That shuffle runs eagerly, so reading the result requires no sort.
    """
    lines, has_multiline_records = _build_physical_lines(text, prefix_length, work)
    records = (
        lines.filter("NOT needs_mending")
        .withColumnRenamed("split", "block")
        .select(_NUMBERED_LINE_COLUMNS)
    )
    if has_multiline_records:
        annotated_lines = work.save(
            _with_quote_state(lines.filter("needs_mending").drop("needs_mending"))
        )
        records = records.union(_merge_multiline_records(annotated_lines, work))
    non_empty_records = records.filter("line_in_block IS NOT NULL")
    return non_empty_records.selectExpr(
        "file_name", "line_no", _STRIP_LINE_ENDING_SQL, "block", "line_in_block"
    )


def _build_physical_lines(
    text: DataFrame, prefix_length: int, work: Workspace
) -> tuple[DataFrame, bool]:
    """Return the numbered lines with their quote state transitions, and whether any line leaves a quote open.

    ``needs_mending`` flags every line of a file that contains such a line.
    """
    lines = text.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS serial",
        # This second counter is evaluated, and therefore incremented, only on non-empty lines.
        r"CASE WHEN value NOT IN ('', '\r') THEN monotonically_increasing_id() END AS filled_serial",
        "value AS line_text",
    ).withColumns(
        {
            "from_outside": ends_inside_quotes(col("line_text"), starts_inside=False),
            "from_inside": ends_inside_quotes(col("line_text"), starts_inside=True),
        }
    )
    # Materialize the lines, because a second scan could split the files differently and assign different IDs.
    lines, metrics = work.save_measured(lines, spans_lines=bool_or("from_outside"))
    splits = lines.groupBy("uri", "split").agg(
        expr(f"substr({_PLAIN_PATH}, {prefix_length + 1}) AS file_name"),
        expr("min(serial) AS first_serial"),
        expr("min(filled_serial) AS first_filled"),
        expr("bool_or(bool_or(from_outside)) OVER (PARTITION BY uri) AS needs_mending"),
    )
    numbered_lines = lines.join(
        broadcast_if_small(*work.save_counted(splits)), ["uri", "split"]
    ).selectExpr(
        "* EXCEPT (uri, serial, first_serial, filled_serial, first_filled)",
        # A split of n bytes yields at most n + 1 lines, so doubling its start offset avoids overlap with earlier splits.
        "2 * split + serial - first_serial AS line_no",
        "filled_serial - first_filled + 1 AS line_in_block",
    )
    return numbered_lines, bool(metrics["spans_lines"])


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Annotate each line with whether it begins and ends inside quotes, and with the first line of its record.

    The same pass numbers the records in each block as ``line_in_block``. Continuation lines are numbered separately as
    ``continuation``, in case the record turns out to be malformed.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    file_window = Window.partitionBy("file_name").orderBy("block")
    lines = lines.selectExpr("*", f"line_no div {LINES_PER_BLOCK} AS block")
    # Most lines do not change the quote state. Keep those only if they may start a block, so that no block is missed.
    transition_lines = lines.filter(
        f"from_outside OR NOT from_inside OR line_no IN (2 * split, block * {LINES_PER_BLOCK})"
    )
    end_states = (
        max_by(column, "line_no").alias(column)
        for column in ("from_outside", "from_inside")
    )
    block_transitions = (
        _accumulate_quote_transitions(transition_lines, block_window)
        .groupBy(*_BLOCK_KEYS)
        .agg(*end_states)
    )
    entered_inside = (
        lag("from_outside", default=False).over(file_window).alias("entered_inside")
    )
    record_number = count_if(
        expr("line_in_block IS NOT NULL AND NOT begins_inside")
    ).over(block_window)
    non_empty_count_at_start = F.max(expr("if(begins_inside, 0, filled)")).over(
        block_window
    )
    position_columns = {
        "first_line": F.max(expr("if(begins_inside, NULL, line_no)")).over(
            block_window
        ),
        "line_in_block": when(isnotnull("line_in_block"), record_number),
        "continuation": col("filled") - non_empty_count_at_start,
    }
    return (
        _accumulate_quote_transitions(
            lines.withColumn("filled", count("line_in_block").over(block_window)),
            block_window,
        )
        .join(
            _accumulate_quote_transitions(block_transitions, file_window).select(
                *_BLOCK_KEYS, entered_inside
            ),
            _BLOCK_KEYS,
        )
        .withColumn(
            "ends_inside", expr("if(entered_inside, from_inside, from_outside)")
        )
        .withColumn(
            "begins_inside",
            coalesce(lag("ends_inside").over(block_window), "entered_inside"),
        )
        .withColumns(position_columns)
        .drop("split", "filled", "from_outside", "from_inside", "entered_inside")
    )


def _accumulate_quote_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each step's quote state transition with the cumulative transition up to and including that step.

    A step either preserves the state, toggles it or sets it unconditionally. The state after a step is therefore the
    most recently set value with all later toggles applied.
    """
    flipped = count_if(expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    last_set = last(
        expr("if(from_outside = from_inside, from_outside != flipped, NULL)"),
        ignorenulls=True,
    )
    return (
        steps.withColumn("flipped", flipped)
        .withColumn("last_set", last_set.over(window))
        .selectExpr(
            "* EXCEPT (from_outside, from_inside, flipped, last_set)",
            "coalesce(last_set, false) != flipped AS from_outside",
            "coalesce(last_set, true) != flipped AS from_inside",
        )
    )


def _merge_multiline_records(lines: DataFrame, work: Workspace) -> DataFrame:
    """Merge each multiline record into a single row, regardless of how many lines it spans.

    A record whose quote is still open at the end of the file is treated as malformed, and its lines stay separate.
    """
    fragments = lines.filter("begins_inside OR ends_inside")
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_starts = fragments.groupBy(*_BLOCK_KEYS).agg(
        F.max(F.max("first_line")).over(preceding_blocks).alias("carried_line")
    )
    fragments = fragments.join(carried_starts, _BLOCK_KEYS).withColumn(
        "first_line", coalesce("first_line", "carried_line")
    )

    record_keys = ["file_name", "first_line"]
    aggregations = expr("bool_and(ends_inside) AS is_broken"), expr(
        "sum(octet_length(line_text) + 1L) - 1 AS size"
    )
    invalid_records = (
        fragments.groupBy(*record_keys)
        .agg(*aggregations)
        .filter(f"is_broken OR size > {MAX_RECORD_BYTES}")
    )
    saved_invalid_records, metrics = work.save_measured(
        invalid_records, too_large=expr("count_if(NOT is_broken)")
    )
    if metrics["too_large"]:
        file_name, first_line = (
            saved_invalid_records.filter("NOT is_broken")
            .select(record_keys)
            .orderBy(record_keys)
            .first()
        )
        line_number = lines.filter(
            (col("file_name") == file_name) & (col("line_no") <= first_line)
        ).count()
        raise RecordTooLargeError(
            f"The record that starts on line {line_number} of {file_name} has over {MAX_RECORD_BYTES} bytes"
        )
    merged = (
        fragments.join(saved_invalid_records, record_keys, "left")
        .groupBy("file_name", expr("if(is_broken, line_no, first_line) AS record_line"))
        .agg(
            expr(
                r"concat_ws('\n', sort_array(collect_list(struct(line_no, line_text))).line_text) AS line_text"
            ),
            expr("min(block) AS block"),
            expr("min_by(line_in_block + continuation, line_no) AS line_in_block"),
        )
    )
    return (
        lines.filter("NOT (begins_inside OR ends_inside)")
        .select(_NUMBERED_LINE_COLUMNS)
        .union(work.save(merged))
    )
