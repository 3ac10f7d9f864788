"""Read and write web pages as ZIP-packaged WARC archives in WACZ layout: ``archive/*.warc.gz`` and ``indexes/*.cdxj``.

WARC members are stored without ZIP compression and each record is gzipped individually. This gives random access to
any record without extracting the package, and lets many tasks read one package in parallel.
"""

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_records
from tallyhouse.llm.tasks import (
    Batches,
    RangeReader,
    split_batches,
    create_file,
    map_batches,
    create_output_folder,
    open_ranges,
)
from tallyhouse.llm.zip_directory import STORED, ArchiveError, list_members
from tallyhouse.operators.skew import lazy_salted_join, with_group_totals

_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_COMPRESSION_LEVEL = 3
_ENTRIES_PER_BATCH = 10_000
# Records starting in the same chunk of a package go to one task, which merges reads across gaps up to _MAX_GAP_BYTES.
_MAX_READ_BYTES = 2**21
_MAX_GAP_BYTES = 2**16

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Maps each output column to its source WARC header.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
}
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(_HEADERS, pa.string()), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: object,
    *,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 100_000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new shared folder and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    and the others as revisits of it. A task holds only one package's index in memory. ``captured_at`` defaults to now.

    Edge cases: null html becomes an empty payload, and large payloads are never truncated. A null URL becomes
    ``about:blank``, and unsafe URL characters are percent-encoded. A page with a null id is always a response.
    Duplicate rows produce identical records. Other columns are ignored. Empty input produces an empty folder.
    """
    base_path = create_output_folder(pages.sparkSession, folder)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        for file_index, first_row in enumerate(rows):
            with create_file(
                f"{base_path}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.wacz"
            ) as file:
                count = _write_package(
                    file,
                    chain([first_row], islice(rows, records_per_archive - 1)),
                    captured_at,
                )
            yield pa.record_batch({"records": [count]})

    payload_expr = "binary(coalesce(string(html), '')) AS payload"
    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", payload_expr
    )
    df = df.withColumn("digest", sha2("payload", 256))
    df = with_group_totals(
        df,
        ["digest"],
        "page_id",
        first="min(if(page_id IS NULL, NULL, (page_id, url)))",
    )
    original_expr = f"if(length(payload) >= {min_revisit_bytes} AND page_id > first.page_id, first, NULL) AS original"
    # Sort deterministically so that a retried task writes the same files.
    df = df.selectExpr(
        "page_id", "url", "payload", "digest", original_expr
    ).sortWithinPartitions("digest", "page_id")
    return (
        map_batches(df, write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_index(
    spark: SparkSession, path: object, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return ``archive, url, offset, length`` for each indexed record in a package or a folder of packages.

    Offsets are relative to the start of the package. Only ZIP directories and indexes are read, so filter the result
    to fetch records selectively. If a package is corrupt, has no index or has ZIP-compressed WARC members, the job
    fails with an error naming it.
    """

    def read_partition(batches: Batches) -> Batches:
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with _open_package(archive) as (read_range, size):
                for entries in batched(
                    _read_index_entries(read_range, size), _ENTRIES_PER_BATCH
                ):
                    yield pa.record_batch(
                        [[archive] * len(entries), *map(list, zip(*entries))],
                        schema=_ENTRY_SCHEMA,
                    )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(path))
        .select("path")
    )
    return map_batches(files_df, read_partition, from_arrow_schema(_ENTRY_SCHEMA))


def read_records(entries: DataFrame) -> DataFrame:
    """Read ``record_type, record_id, refers_to, url, captured_at, page_id, payload`` for rows of :func:`read_index`.

    For HTTP messages, the payload is the body as recorded. Missing headers become null.
    """

    def read_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (archive, _), chunk_rows in groupby(rows, itemgetter("archive", "stretch")):
            with _open_package(archive) as (read_range, _):
                headers, payloads = zip(
                    *map(
                        warc_records.parse_record,
                        _read_coalesced_ranges(read_range, list(chunk_rows)),
                    )
                )
            columns = [
                [record.get(header) for record in headers]
                for header in _HEADERS.values()
            ]
            yield pa.record_batch([*columns, list(payloads)], schema=_RECORD_SCHEMA)

    # Index entries are small but expensive to process, so fix the partition count to prevent coalescing.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_df = entries.selectExpr(
        "archive", "offset", "length", f"offset div {_MAX_READ_BYTES} AS stretch"
    )
    ranges_df = ranges_df.repartition(
        num_partitions, "archive", "stretch"
    ).sortWithinPartitions("archive", "offset")
    casts = {
        "captured_at": col("captured_at").try_cast("timestamp"),
        "page_id": col("page_id").try_cast("bigint"),
    }
    return map_batches(
        ranges_df, read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(casts)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it refers to, and add that page's id as ``original_page_id``.

    These are null if the response is not in ``records``. The input is scanned several times, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id AS refers_to", "page_id AS original_page_id", *columns
    )
    revisits = records.where(is_revisit).drop(*columns)
    resolved = lazy_salted_join(
        revisits,
        responses.dropDuplicates(["refers_to"]),
        "refers_to",
        "record_id",
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _write_package(
    file: pa.NativeFile, pages: Iterable[dict], captured_at: datetime
) -> int:
    index = []
    page_list = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    size = 0
    checksum = hashlib.sha256()
    timestamp = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    with zipfile.ZipFile(file, "w") as package:
        with package.open(
            zipfile.ZipInfo(f"archive/{_WARC_NAME}"), "w", force_zip64=True
        ) as warc:
            for page in pages:
                record = warc_records.format_record(page, captured_at)
                compressed = zlib.compress(
                    record, _COMPRESSION_LEVEL, warc_records.GZIP
                )
                index.append(
                    warc_records.format_index_line(
                        page, captured_at, _WARC_NAME, size, len(compressed)
                    )
                )
                page_list.append(
                    {
                        "url": warc_records.format_target_uri(page["url"]),
                        "ts": timestamp,
                    }
                )
                checksum.update(compressed)
                size += warc.write(compressed)

        resources = [
            _build_resource_descriptor(
                f"archive/{_WARC_NAME}", checksum.hexdigest(), size
            )
        ]
        lines = {
            "indexes/index.cdxj": sorted(index),
            "pages/pages.jsonl": [json.dumps(page) + "\n" for page in page_list],
        }
        for name, content in (
            (name, "".join(content).encode()) for name, content in lines.items()
        ):
            package.writestr(
                zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED, _COMPRESSION_LEVEL
            )
            resources.append(
                _build_resource_descriptor(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": timestamp,
            "resources": resources,
        }
        package.writestr(
            zipfile.ZipInfo("datapackage.json"), json.dumps(manifest, indent=2)
        )
    return len(index)


def _build_resource_descriptor(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


@contextmanager
def _open_package(address: str) -> Iterator[tuple[RangeReader, int]]:
    try:
        with open_ranges(address) as reader_and_size:
            yield reader_and_size
    except (ValueError, KeyError, zlib.error) as error:
        raise ArchiveError(f"Cannot read {address}: {error}") from error


def _read_index_entries(
    read: RangeReader, file_size: int
) -> Iterator[tuple[str | None, int, int]]:
    members = list_members(read, file_size)
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise ArchiveError("It has no index")
    warcs = (
        member
        for member in members
        if member.name.endswith((".warc", ".warc.gz")) and member.method == STORED
    )
    extents = {
        member.name.rpartition("/")[2]: (member.content_at(read), member.size)
        for member in warcs
    }
    for index in indexes:
        for line in _lines(
            _decompress_gzip(index.chunks(read))
            if index.name.endswith(".gz")
            else index.chunks(read)
        ):
            # Lines starting with "!" are index metadata.
            if not line.strip() or line.startswith(b"!"):
                continue
            entry = json.loads(line.split(b" ", 2)[-1])
            name = entry["filename"].rpartition("/")[2]
            offset = int(entry["offset"])
            length = int(entry["length"])
            warc_offset, warc_size = extents.get(name, (0, 0))
            if not 0 <= offset < offset + length <= warc_size:
                raise ArchiveError(
                    f"{name} is missing, compressed by ZIP or shorter than its index says"
                )
            yield entry.get("url"), warc_offset + offset, length


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(warc_records.GZIP)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(warc_records.GZIP)


def _lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        yield from complete_lines
    yield remainder


def _read_coalesced_ranges(read: RangeReader, entries: list[dict]) -> Iterator[bytes]:
    """Yield the bytes of each entry, coalescing nearby ranges into one read. Entries must be sorted by offset."""
    range_groups: list[list[tuple[int, int]]] = []
    for entry in entries:
        if (
            not range_groups
            or entry["offset"] > range_groups[-1][-1][1] + _MAX_GAP_BYTES
        ):
            range_groups.append([])
        range_groups[-1].append((entry["offset"], entry["offset"] + entry["length"]))
    for ranges in range_groups:
        base_offset = ranges[0][0]
        content = read(base_offset, max(end for _, end in ranges) - base_offset)
        yield from (
            content[start - base_offset : end - base_offset] for start, end in ranges
        )
