"""Mix sources to target weights by systematic sampling, using only built-in Spark operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    regexp_count,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.prefix_sums import assign_hash_bucket, with_lots, with_prefix_sum
from tallyhouse.llm.rows import packed, unpack_rows
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.ranking import SortedTable, SumOf, numbered
from tallyhouse.sources.workspace import Workspace

# Documents are ordered by logarithmic size class, each about 2% wide.
_SIZE_CLASSES_PER_DOUBLING = 32


def count_words(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``pattern`` round-robin to the sources in code point order, nulls last."""
    sources = numbered(
        docs.selectExpr("string(source) AS source").distinct(),
        [asc_nulls_last("source")],
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return sources.select(
        "source",
        weights[((col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    *,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document. Adds ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` requires ``doc_id``, ``source`` and, unless ``size`` overrides the default word count, ``text``. The budget
    is ``budget_share`` times the total size, allocated to sources by ``weights`` (``source, weight``). Each target is
    capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other sources.

    The expected number of copies of a document is ``target / source_size``. This is accumulated within each source from
    a random offset, and a document is sampled once for each integer the running sum crosses. Documents are ordered by
    size, so the sample is within about one document of the target. The same rows and seed produce the same mixture.

    Edge cases: a null source is a separate source, and a null text or size counts as 0. Sources with zero size or no
    positive weight are not sampled. Rows with null or duplicate ids are sampled normally, and are salted if numerous
    enough to cause skew. Rows that tie on source, size and id get a deterministic total number of copies, but which of
    them gets an extra copy is unspecified. Other columns are preserved unless an output column has the same name. Empty
    input returns no rows.
    """
    if budget_share < 0 or max_repeats <= 0:
        raise ValueError(
            "budget_share must not be negative and max_repeats must be positive"
        )
    size = (
        count_words(col("text"))
        if size is None
        else coalesce(size.cast("bigint"), lit(0))
    )
    work = Workspace(docs.sparkSession)
    rows = packed(docs, source=col("source").cast("string"), size=size)
    rows = with_lots(rows, xxhash64(lit(seed), "row.doc_id"), work)
    targets, row_count = _compute_source_targets(
        rows, weights, budget_share, max_repeats, work
    )

    size_class = floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    bucket_keys = [size_class, assign_hash_bucket(col("lot"), row_count)]
    ranked = with_prefix_sum(
        rows, lit(1), col("source"), bucket_keys, ["size", "lot"], targets
    )
    # Use decimals to keep the sums exact, so rounding errors cannot give a document an extra copy.
    expected_copies = expr(
        "cast(coalesce(try_divide(target, source_size), 0) AS decimal(20, 12))"
    )
    offset = expr(
        f"cast(pmod(xxhash64({seed}, source), 1000000000) / 1e9 AS decimal(12, 12))"
    )
    start = offset + expected_copies * col("before").cast("decimal(15, 0)")
    copies = (floor(start + expected_copies) - floor(start)).cast("int")
    return unpack_rows(
        ranked.withColumn("copies", copies), "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: float = 2.0,
    *,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy that :func:`plan_mixture` assigns to it."""
    rows = packed(docs, doc_id=col("doc_id"), source=col("source"))
    plan = plan_mixture(
        rows,
        weights,
        budget_share,
        max_repeats,
        size=count_words(col("row.text")),
        seed=seed,
    )
    return unpack_rows(plan.select("row", explode(array_repeat(lit(0), "copies"))))


def _compute_source_targets(
    rows: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: float,
    work: Workspace,
) -> tuple[DataFrame, int]:
    """Return ``group, source_size, target`` for each source, and the total row count.

    Uses water-filling: all uncapped sources get the same size per unit of weight (the level). Sources hit their caps in
    order of cap / weight. Treating any prefix of them as capped never overestimates the level, so the maximum is exact.
    """
    size_rows = rows.selectExpr("source", "size", "1 AS documents", "0D AS weight")
    weight_rows = weights.selectExpr("string(source)", "0L", "0", "double(weight)")
    agg_exprs = (
        "sum(size) AS source_size",
        "sum(documents) AS documents",
        "max(weight) AS weight",
    )
    sources = (
        size_rows.union(weight_rows)
        .groupBy("source")
        .agg(*map(expr, agg_exprs))
        .filter("documents > 0")
    )
    sources = sources.withColumn("cap", col("source_size") * float(max_repeats))

    order = [try_divide("cap", "weight").asc_nulls_last(), col("source")]
    table = SortedTable(
        sources,
        order,
        work,
        **{name: F.sum(name) for name in ("source_size", "documents", "weight")},
    )
    budget = budget_share * (table.measured["source_size"] or 0)
    total_weight = table.measured["weight"] or 0.0
    cumulative = work.save(
        table.running_totals(capped_size=SumOf("cap"), capped_weight=SumOf("weight"))
    )
    levels = try_divide(
        budget - col("capped_size"), total_weight - col("capped_weight")
    )
    level = max(
        cumulative.agg(F.max(levels)).first()[0] or 0.0,
        budget / total_weight if total_weight else 0.0,
    )
    target = least("cap", col("weight") * level).alias("target")
    return (
        cumulative.select(col("source").alias("group"), "source_size", target),
        table.measured["documents"] or 0,
    )
