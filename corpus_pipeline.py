"""Build a tokenised training mix from raw documents: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are checkpointed
as Parquet in the shared checkpoint directory, so losing an executor recomputes at most part of one stage.
Every stage returns empty output for empty input, and all but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources, assign_cyclic_weights
from tallyhouse.llm.pieces import get_tokenizer_path
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row, including duplicates, is evaluated independently on its full text, without truncation.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id per group.

    Rows with a null id or no words are not grouped and are retained. Long texts are compared without truncation. Among
    rows with the same id, the one whose text sorts last is kept, with ties broken by the other columns, ascending.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the target source weights.

    A null source is treated as a separate source, null or empty text has size zero, and duplicate rows count as
    separate documents. Long texts are never truncated or split.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, queries.MIX_BUDGET_SHARE, queries.MIX_MAX_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates, and return its token count and digests.

    Null text is treated as empty, and long texts are encoded without truncation.
    """
    return queries.token_digests(docs, get_tokenizer_path(queries.WORD_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("mix_sources", mix),
    ("bpe_encode_decode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    workspace = Workspace(spark)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir))
    return docs
