"""Corpus queries that run each operator with its production settings, given a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, length, lit, sha2, unhex

from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.embedding_dedup import find_near_duplicates
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.merkle import TreeShape, verify_documents, write_manifest
from tallyhouse.llm.mixing import plan_mixture, assign_cyclic_weights, count_words
from tallyhouse.llm.pieces import get_tokenizer_path
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.secret_scan import PATTERNS, scan_secrets
from tallyhouse.llm.sharding import assign_shards, link_documents_by_key, stored_size
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tallyhouse.sources.workspace import Workspace

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_REPEATS = 2
SHARD_COUNT = 16
END_OF_DOCUMENT_ID = 2
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    word_counts = Workspace(spark).save(
        docs.select("doc_id", "source", count_words(col("text")).alias("size"))
    )
    weights = assign_cyclic_weights(word_counts, SOURCE_WEIGHTS)
    plan = plan_mixture(
        word_counts, weights, MIX_BUDGET_SHARE, MIX_MAX_REPEATS, size=col("size")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license notice with its coverage and span. Documents without a notice get one row of nulls."""
    scan_results = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scan_results.selectExpr(
        "doc_id", "inline_outer(matches) AS (license, coverage, span_start, span_end)"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = Workspace(spark) / "tokens"
    write_token_files(
        docs,
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    Null text is treated as zero bytes, so its checksum is 0. It is never grouped with other documents.
    """
    text = col("text").cast("string")
    derived_columns = {
        "size": stored_size(text),
        "text_crc32": crc32(coalesce(text, lit("")).cast("binary")),
        "digest": unhex(sha2(text, 256)),
    }
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .withColumns(derived_columns)
        .select("doc_id", *derived_columns)
    )
    docs = Workspace(spark).save(docs)
    sharded = assign_shards(
        docs.drop("digest"),
        link_documents_by_key(docs, col("digest")),
        SHARD_COUNT,
        size=col("size"),
    )
    strategy_expr = "'bytes' AS law"
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        strategy_expr,
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then read back each page's record type, payload size and digest."""
    workspace = Workspace(spark)
    write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        workspace / "archives",
        min_revisit_bytes=100,
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records = read_records(read_index(spark, workspace / "archives")).withColumns(
        payload_columns
    )
    records = workspace.save(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", *payload_columns
        )
    )
    resolved = resolve_revisits(records, *payload_columns)
    return resolved.selectExpr(
        "page_id", *payload_columns, "record_type", "original_page_id AS refers_to"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate cluster and keep flag at cosine similarity 0.93 within its label."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, a flag for short or repetitive text, and the overall filter result."""
    assessed = assess_quality(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assessed.withColumn(
        "base_failed", expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    result_exprs = (
        "kept AND NOT base_failed AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )
    return assessed.selectExpr("doc_id", *count_columns, "base_failed", *result_exprs)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return token_digests(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each row's text, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return encode_texts(docs, tokenizer_path, and_decode=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning match counts per pattern, a digest of the full matches and all spans."""
    return secret_digests(
        scan_secrets(
            read_corpus_table(spark, data_dir, "documents"), whole_matches=True
        )
    )


def secret_digests(scan_results: DataFrame) -> DataFrame:
    """Return ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``, formatting each span as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERNS
    )
    matches_expr = format_spans(
        f"filter(spans, span -> span.kind IN {tuple(PATTERNS)})"
    )
    return scan_results.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({matches_expr}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def manifest_check(
    docs: DataFrame, docs_to_verify: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Write the Merkle manifest of ``docs`` and check ``docs_to_verify`` against it, reporting each proof's digest."""
    manifest_dir = Workspace(docs.sparkSession) / "manifest"
    write_manifest(docs, manifest_dir, shape)
    siblings_expr = "array_join(transform(proof, step -> step.left || step.right), '')"
    digest_exprs = (
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
    )
    return verify_documents(docs_to_verify, manifest_dir).selectExpr(
        "doc_id", *digest_exprs, "verified"
    )
