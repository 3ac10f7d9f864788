"""A table's file index in the manifest: the Parquet directories (pieces) to read and the files in them to exclude.

File listing, partition discovery, statistics and file pruning are all left to Spark's Parquet source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.functions.membership import is_in_sql

DATA_FILE = "data_file"


@dataclass(frozen=True)
class FileIndex:
    """The number of active ``files`` in each piece, and the ``replaced`` files, each named ``<piece>/<file>``."""

    files: Mapping[str, int] = field(default_factory=dict)
    replaced: Sequence[str] = ()

    def adding(
        self, pieces: Mapping[str, int], replacing: Collection[str] = ()
    ) -> FileIndex:
        """Return a copy that adds ``pieces``, excludes the files in ``replacing`` and drops empty pieces."""
        counts = Counter({**self.files, **pieces}) - Counter(map(piece_of, replacing))
        return FileIndex(
            dict(counts),
            [file for file in (*self.replaced, *replacing) if piece_of(file) in counts],
        )

    def has_files(self, files: Collection[str]) -> bool:
        return all(piece_of(file) in self.files for file in files) and set(
            self.replaced
        ).isdisjoint(files)

    def given_up_since(self, previous: FileIndex) -> set[str]:
        """Return the pieces and files that were active in ``previous`` but have since been removed."""
        return (previous.files.keys() - self.files.keys()) | (
            set(self.replaced) - set(previous.replaced)
        )


def piece_of(file: str) -> str:
    return file.partition("/")[0]


def with_data_file(scan: DataFrame, depth: int = 2) -> DataFrame:
    """Add a ``data_file`` column to a Parquet scan, holding the last ``depth`` components of each row's file path."""
    return scan.selectExpr(
        "*", f"substring_index(_metadata.file_path, '/', {-depth}) AS {DATA_FILE}"
    )


def filter_to_files(df: DataFrame, files: Collection[str]) -> DataFrame:
    """Return the rows from the given files. Spark prunes the other files, so they are never opened."""
    return df.filter(is_in_sql(DATA_FILE, files)).drop(DATA_FILE)


def exclude_files(df: DataFrame, files: Collection[str]) -> DataFrame:
    return df.filter(f"NOT {is_in_sql(DATA_FILE, files)}") if files else df


def count_rows_by_file(df: DataFrame) -> dict[str, int]:
    """Return the row count for each ``data_file`` that appears in ``df``."""
    return dict(df.groupBy(DATA_FILE).count().collect())
