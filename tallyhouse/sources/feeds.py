"""Input feeds for the file loader: files on a file system, or a Parquet archive of their lines.

Both feed types paginate their file listings, so that no query plan has to contain every file name.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from tallyhouse.sources.csv_lines import is_archive, plain_path, read_files, read_lines
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.workspace import Workspace

FILES_PER_PAGE = 10_000

RECORD_COUNT = "greatest(count_if(line_text != '') - 1, 0) AS total_rows"


class FeedFile(NamedTuple):
    """A file in a feed. ``version`` changes when it is rewritten. ``total_rows`` is set if known at listing time."""

    name: str
    path: str
    version: str
    total_rows: int | None = None


class Feed(Protocol):
    address: str

    def pages(self) -> Iterator[list[FeedFile]]:
        """Yield all files in pages, sorted by name and then by directory."""

    def read(
        self, files: Sequence[FeedFile], work: Workspace
    ) -> tuple[DataFrame, list[int]]:
        """Return the lines of ``files`` (possibly a superset), with the path as ``file_name``, and per-file record counts."""


def open_feed(spark: SparkSession, path: object) -> Feed:
    return (_ArchiveFeed if is_archive(path) else _FileFeed)(spark, path)


class _FileFeed:
    """A feed backed by a file, directory or glob. Files are versioned by size and modification time."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark, self._path = spark, str(path)
        self.address = SharedPath(spark, path).absolute()

    def pages(self) -> Iterator[list[FeedFile]]:
        reader = self._spark.read.format("binaryFile")
        paths = map(plain_path, reader.load(self._path).inputFiles())
        for page in batched(
            sorted((path.rpartition("/")[2], path) for path in paths), FILES_PER_PAGE
        ):
            listing = reader.load(
                _escape_glob_paths(path for _, path in page), recursiveFileLookup=True
            )
            file_metadata = listing.selectExpr(
                "_metadata.file_path", "length || '@' || unix_millis(modificationTime)"
            )
            versions = {
                plain_path(uri): version for uri, version in file_metadata.collect()
            }
            # Spark returns no row for an empty file.
            yield [
                FeedFile(name, path, versions.get(path, "empty")) for name, path in page
            ]

    def read(
        self, files: Sequence[FeedFile], work: Workspace
    ) -> tuple[DataFrame, list[int]]:
        lines = read_files(
            self._spark, _escape_glob_paths(file.path for file in files), work
        )
        record_counts = dict(
            lines.groupBy("file_name").agg(expr(RECORD_COUNT)).collect()
        )
        return lines, [record_counts.get(file.path, 0) for file in files]


class _ArchiveFeed:
    """A feed backed by a ``file_name, line_no, line_text`` table. Files are versioned by a checksum of their lines."""

    def __init__(self, spark: SparkSession, path: object):
        self._lines = read_lines(spark, path)
        self.address = SharedPath(spark, path).absolute()

    def pages(self) -> Iterator[list[FeedFile]]:
        checksum = expr("hex(bit_xor(xxhash64(line_no, line_text))) AS version")
        with Workspace(self._lines.sparkSession) as work:
            remaining = listing = work.save(
                self._lines.groupBy("file_name").agg(checksum, expr(RECORD_COUNT))
            )
            while page := remaining.orderBy("file_name").take(FILES_PER_PAGE):
                yield [
                    FeedFile(name, f"{self.address}#{name}", version, count)
                    for name, version, count in page
                ]
                if len(page) < FILES_PER_PAGE:
                    break
                remaining = listing.filter(col("file_name") > page[-1].file_name)

    def read(
        self, files: Sequence[FeedFile], work: Workspace
    ) -> tuple[DataFrame, list[int]]:
        lines = self._lines.filter(
            col("file_name").between(files[0].name, files[-1].name)
        )
        path = concat(lit(f"{self.address}#"), "file_name")
        return lines.withColumn("file_name", path), [file.total_rows for file in files]


def _escape_glob_paths(paths: Iterator[str]) -> list[str]:
    """Escape glob metacharacters, since Spark interprets every path as a glob pattern."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
