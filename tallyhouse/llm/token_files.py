"""Binary storage for token ids, with random access to any token.

A folder contains ``part-*.dac`` files in document order, each a sequence of blocks of whole documents::

    document count (u32); per document: id (i64), length (u32), has-id flag (u8); ``dac``-encoded tokens

The block index, ``blocks.parquet`` in the same folder, stores each block's location and global token offset. It is
written last, so a folder without it is incomplete.
"""

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, left, lit
from tokenizers import Tokenizer

from tallyhouse.llm import dac
from tallyhouse.llm.pieces import PieceEncoder, broadcast_tokenizer
from tallyhouse.llm.prefix_sums import with_prefix_sum
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    Batches,
    split_batches,
    create_file,
    select_id_and_text,
    map_batches,
    create_output_folder,
    open_ranges,
)
from tallyhouse.operators.skew import lazy_salted_join
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.workspace import Workspace

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_BLOCK_SCHEMA = "part bigint, offset bigint, codes_at bigint, n_tokens bigint"
# Positions are matched to blocks with an equi-join on chunks of this many tokens.
_TOKENS_PER_CHUNK = 2**18
# Spark collects a sample of the range partitioning keys, so they must be short. Partitions are sorted by the full text.
_RANGE_KEY_CHARACTERS = 64


def write_token_files(
    docs: DataFrame,
    folder: object,
    tokenizer_path: str,
    end_id: int,
    *,
    block_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize each ``text`` with ``tokenizers``, append ``end_id``, and write the tokens in ``doc_id`` order.

    The folder must be new and on shared storage. Each task writes one id range, buffering the tokens for about
    ``block_bytes`` of text at a time. Special tokens and the tokenizer's truncation and padding are disabled.

    Edge cases: null or empty text produces only the end id, and long texts are never truncated. Null ids sort last.
    Rows with duplicate ids are all written, ordered by text. Other columns are ignored. Empty input produces a folder
    with no documents.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    base_path = create_output_folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        batches = split_batches(batches, "text", block_bytes)
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _build_encoder(tokenizer.value)
        part = TaskContext.get().partitionId()
        blocks = []
        with create_file(_get_part_path(base_path, part)) as file:
            for batch in chain([first_batch], batches):
                ids, offset = encoder(batch["text"]), file.tell()
                tokens = np.insert(ids.values, ids.offsets[1:], end_id)
                file.write(_serialize_document_table(batch["doc_id"], ids.lengths + 1))
                blocks.append(
                    {
                        "part": part,
                        "offset": offset,
                        "codes_at": file.tell(),
                        "n_tokens": len(tokens),
                    }
                )
                file.write(dac.encode(tokens))
        yield pa.RecordBatch.from_pylist(blocks)

    # Partition by text prefix as well as id, to avoid skew when many ids are null or duplicated.
    id_order = asc_nulls_last("doc_id")
    text_prefix = left("text", lit(_RANGE_KEY_CHARACTERS))
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(id_order, text_prefix)
        .sortWithinPartitions(id_order, "text")
    )
    with Workspace(spark) as workspace:
        blocks_df = workspace.save(
            map_batches(sorted_df, write_partition, _BLOCK_SCHEMA)
        )
        index_df = with_prefix_sum(
            blocks_df, col("n_tokens"), lit(0), [col("part")], ["offset"]
        )
        index_df.withColumnRenamed("before", "start").write.parquet(
            f"{base_path}/blocks.parquet"
        )


def read_token_files(spark: SparkSession, folder: object) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each document. ``start`` is its global token offset.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    base_path = SharedPath(spark, folder).absolute()

    def read_partition(batches: Batches) -> Batches:
        for part, blocks in groupby(_rows(batches), itemgetter("part")):
            with open_ranges(_get_part_path(base_path, part)) as (read_range, _):
                for block in blocks:
                    table_bytes = read_range(
                        block["offset"], block["codes_at"] - block["offset"]
                    )
                    documents = np.frombuffer(table_bytes, _DOCUMENT_DTYPE, offset=4)
                    lengths = documents["n_tokens"].astype(np.int64)
                    ids = Ragged(
                        dac.Codes(read_range, block["codes_at"]).decode(),
                        lengths_to_offsets(lengths),
                    )
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    columns = [
                        doc_ids,
                        block["start"] + ids.offsets[:-1],
                        lengths,
                        ids.to_binary().cast(pa.binary()),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    # The block index is small but each row is expensive to process, so fix the partition count to prevent coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = (
        _read_block_index(spark, base_path)
        .repartition(num_partitions, "start")
        .sortWithinPartitions("start")
    )
    return map_batches(
        blocks_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def tokens_at(positions: DataFrame, folder: object) -> DataFrame:
    """Return ``position, token_id`` for each global token ``position``, without decoding whole blocks.

    Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    base_path = SharedPath(spark, folder).absolute()

    def look_up_tokens(batches: Batches) -> Batches:
        for batch in batches:
            tokens = []
            for (part, codes_offset), block_rows in groupby(
                batch.to_pylist(), itemgetter("part", "codes_at")
            ):
                with open_ranges(_get_part_path(base_path, part)) as (read_range, _):
                    codes = dac.Codes(read_range, codes_offset)
                    tokens += [
                        codes[row["position"] - row["start"]] for row in block_rows
                    ]
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": pa.array(tokens, pa.int64()),
                }
            )

    chunks_expr = f"sequence(start div {_TOKENS_PER_CHUNK}, (start + n_tokens - 1) div {_TOKENS_PER_CHUNK})"
    blocks_df = _read_block_index(spark, base_path).selectExpr(
        "*", f"explode({chunks_expr}) AS stretch"
    )
    query_df = positions.selectExpr(
        "bigint(position) AS position", f"position div {_TOKENS_PER_CHUNK} AS stretch"
    )
    joined_df = lazy_salted_join(query_df, blocks_df, "stretch", "position").filter(
        "position - start BETWEEN 0 AND n_tokens - 1"
    )
    return map_batches(
        joined_df.sortWithinPartitions("position"),
        look_up_tokens,
        "position bigint, token_id bigint",
    )


def _get_part_path(base_path: str, part: int) -> str:
    return f"{base_path}/part-{part:06d}.dac"


def _read_block_index(spark: SparkSession, base_path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, start bigint").parquet(
        f"{base_path}/blocks.parquet"
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _serialize_document_table(doc_ids: pa.Array, lengths: np.ndarray) -> bytes:
    table = np.empty(len(lengths), _DOCUMENT_DTYPE)
    table["doc_id"], table["n_tokens"] = doc_ids.fill_null(0).to_numpy(), lengths
    table["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return struct.pack("<I", len(table)) + table.tobytes()


@lru_cache(maxsize=1)
def _build_encoder(config: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> Ragged:
        # With pretokenized input, the library encodes each "word" independently.
        encoded = tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pieces)
        )
        return Ragged(np.array(encoded.ids, np.int32), lengths_to_offsets(lengths))

    return PieceEncoder(encode_pieces, json.loads(config))
