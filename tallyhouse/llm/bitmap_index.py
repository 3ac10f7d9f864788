"""Compressed per-group bitmaps for computing an id's rank within its group without sorting the ids.

Ids are partitioned into chunks of 4,096, as in Roaring bitmaps (Chambi, Lemire, Kaser and Godin, 2016). Each non-empty
chunk is one row, storing only those of its 64 words that are non-zero. The rank directory has two levels of popcounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, shiftright

from tallyhouse.llm.prefix_sums import with_prefix_sum

CHUNK = "shiftright(id, 12)"
_WORD_MASK = "shiftleft(1L, int(shiftright(id, 6) & 63))"
_BIT_MASK = "shiftleft(1L, int(id & 63))"


def build_bitmaps(members: DataFrame) -> DataFrame:
    """Build ``group, chunk, occupied, words, ranks, before`` from ``group, id`` rows, ignoring null and duplicate ids.

    ``occupied`` is a bitmask of the stored ``words``. ``ranks`` holds the number of the chunk's ids before each word,
    followed by the chunk's total. ``before`` counts the group's ids in earlier chunks. Bits are aggregated map-side, so
    only words are shuffled.
    """
    keys = "group", expr(f"{CHUNK} AS chunk"), expr(f"{_WORD_MASK} AS mask")
    words = (
        members.filter("id IS NOT NULL")
        .groupBy(*keys)
        .agg(expr(f"bit_or({_BIT_MASK}) AS bits"))
    )
    by_mask = expr("map_from_entries(collect_list(struct(mask, bits))) AS by_mask")
    chunks = words.groupBy("group", "chunk").agg(
        expr("bit_or(mask) AS occupied"), by_mask
    )
    words_expr = "array_compact(transform(sequence(0, 63), word -> by_mask[shiftleft(1L, word)])) AS words"
    ranks_expr = "aggregate(words, array(0), (sums, word) -> array_append(sums, element_at(sums, -1) + bit_count(word)))"
    chunks = chunks.selectExpr("* EXCEPT (by_mask)", words_expr).selectExpr(
        "*", f"{ranks_expr} AS ranks"
    )
    # Chunk numbers have 52 bits, so with these buckets no task sums more than 2^18 counts.
    bucket_keys = [shiftright("chunk", 36), shiftright("chunk", 18)]
    return with_prefix_sum(chunks, cardinality(), col("group"), bucket_keys, ["chunk"])


def cardinality() -> Column:
    """Return the number of ids in a chunk."""
    return element_at("ranks", -1)


def rank() -> Column:
    """Return the number of lower ids in the group for an ``id`` joined to its chunk, or null if its bit is not set."""
    word_index = "bit_count(occupied & ~shiftleft(-1L, int(shiftright(id, 6) & 63)))"
    word = f"get(words, {word_index})"
    is_set = f"(occupied & {_WORD_MASK}) != 0 AND ({word} & {_BIT_MASK}) != 0"
    return expr(
        f"if({is_set}, before + ranks[{word_index}] + bit_count({word} & ~shiftleft(-1L, int(id & 63))), NULL)"
    )


def select() -> Column:
    """Return the id for a ``position`` joined to the chunk that contains it. This is the inverse of :func:`rank`."""

    def nth_set_bit(word: str, n: str) -> str:
        return f"filter(sequence(0, 63), place -> bit_get({word}, place) = 1)[int({n})]"

    word_index = (
        "size(filter(ranks, ids_before -> ids_before <= position - before)) - 1"
    )
    word_offset = nth_set_bit("occupied", "holder")
    bit_offset = nth_set_bit("words[holder]", "position - before - ranks[holder]")
    return expr(
        f"transform(array({word_index}), holder -> shiftleft(chunk, 12) | shiftleft({word_offset}, 6) | {bit_offset})[0]"
    )
