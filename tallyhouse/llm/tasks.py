"""Executor-side utilities: shipping this package, bounding batch sizes, and file I/O on shared storage."""

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.llm.ragged import mark_run_starts
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.workspace import Workspace

Batches = Iterator[pa.RecordBatch]
# Takes (offset, length) and returns ``length`` bytes starting at ``offset``.
RangeReader = Callable[[int, int], bytes]

# Vectorized code needs tens of bytes of memory per byte of text in a batch.
BATCH_BYTES = 2**21


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, including those added later."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(files("tallyhouse"), "tallyhouse"):
            archive.writestr(name, source)
    # Spark fetches the file for every new executor until the application ends, so it must outlive temporary workspaces.
    path = Workspace(spark, lasting=True) / f"tallyhouse-{uuid.uuid4().hex}.zip"
    path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path.absolute())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith((".py", ".txt")):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, dropping other columns that could conflict with the text operators."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes or list items in ``column``, excluding its first row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        ends = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(ends // limit)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def create_output_folder(spark: SparkSession, folder: object) -> str:
    """Create an output folder, which must be new or empty, and return its fully qualified path."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.absolute()


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by renaming a temporary file. A retried task replaces its earlier output."""
    file_system, path = _resolve_filesystem(address)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


@contextmanager
def open_ranges(address: str) -> Iterator[tuple[RangeReader, int]]:
    """Open a file and yield a byte-range reader and the file size."""
    file_system, path = _resolve_filesystem(address)
    with file_system.open_input_file(path) as file:

        def read_range(offset: int, length: int) -> bytes:
            if len(content := file.read_at(length, offset)) != length:
                raise EOFError(f"{address} ends before byte {offset + length}")
            return content

        yield read_range, file.size()


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    if address.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", address)
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@")
    )
