"""Shared helpers for the corpus tests. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tallyhouse.sources.tables import literal_table

# Covers null, empty and whitespace-only text, Unicode spaces, accents, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "two words\n",
    "a\x0bb\x0cc\x1cd\x00e",
    "no break   em　 \u0085\n\nend  ",
    "ÉCOLE école ΟΔΟΣ İstanbul ẞ ́x",
    "日本語のテキスト 🙂🙂 ²3½",
    "it's WE'LL x'd '' 's 12345 !!!???",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>\n",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return literal_table(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    common_cols = (
        "row",
        "size",
        "digest",
        "before",
        "lot",
        "first",
        "copies",
        "_salt",
        "_cell",
        "odd.name",
    )
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in dict.fromkeys((*common_cols, *extra_cols))
        )
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, with an English stop word in every fourth position."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(num_words)
    )
    return [
        rng.choice(["the", "of", "and"]) if index % 4 == 0 else word
        for index, word in enumerate(random_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return each node's component ID (its lowest reachable node) and degree, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {
        node: (labels[node], sum(node in edge for edge in edges)) for node in labels
    }


def spark_hash(*values: int | bytes) -> int:
    """Reproduce Spark's ``xxhash64`` for 64-bit integers and for other values passed as bytes."""
    hash_value = 42
    for value in values:
        value_bytes = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        hash_value = xxh64_intdigest(value_bytes, hash_value)
    return hash_value - 2**64 * (hash_value >= 2**63)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
