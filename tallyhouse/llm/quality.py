"""Document quality rules: a table of thresholds, compiled into a single projection of built-in expressions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.rows import packed, unpack_rows
from tallyhouse.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have not or an
    de la le et les des en un une du que est pour qui dans par pas au sur avec
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als
    el y los las se del por con no una su para es al lo
""".split()

# Metrics available to rules, as SQL over a document's counts. A zero denominator gives null, which passes every rule.
MEASURES = {
    "n_words": "n_words",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbol_ratio": "try_divide(n_symbols, n_words)",
    "non_letter_ratio": "try_divide(n_non_letters, word_chars)",
    "capital_ratio": "try_divide(n_capitals, word_chars)",
    "stop_word_ratio": "try_divide(n_stop_words, n_words)",
    "repeat_word_ratio": "try_divide(n_repeat_words, n_words)",
    "dup_line_ratio": "try_divide(n_dup_lines, n_lines)",
    "bullet_line_ratio": "try_divide(n_bullet_lines, n_lines)",
    "ellipsis_line_ratio": "try_divide(n_ellipsis_lines, n_lines)",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds that a document's ``measure`` must fall within to pass."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"Unknown measure {self.measure!r}; choose from {', '.join(MEASURES)}"
            )


# Based on the heuristics in Rae et al., "Scaling Language Models" (2021). The duplicate line threshold is relaxed so
# that a single paragraph between an identical header and footer passes.
DEFAULT_RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=3, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("non_letter_ratio", high=0.3),
    Rule("capital_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.03),
    Rule("repeat_word_ratio", high=0.5),
    Rule("dup_line_ratio", high=0.4),
    Rule("bullet_line_ratio", high=0.9),
    Rule("ellipsis_line_ratio", high=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text`` counts used by ``MEASURES``, ``failed_rules`` (as measure names) and the boolean ``kept``.

    The default ``stop_words`` cover English, French, German and Spanish, so the stop word rule rejects most text in
    other languages. Pass that language's stop words or omit the rule. Requires no shuffle or Python UDF.

    Edge cases: a null text is treated as empty, so all its counts are 0. Texts are not truncated. Rows are evaluated
    independently, so ids may be null or duplicated. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    counts_df = _with_counts(packed(docs), stop_words)
    failures = (
        when(~expr(MEASURES[rule.measure]).between(rule.low, rule.high), rule.measure)
        for rule in rules
    )
    assessed_df = counts_df.withColumn(
        "failed_rules", array_compact(array(*failures).cast("array<string>"))
    )
    assessed_df = assessed_df.withColumn("kept", size("failed_rules") == 0)
    return unpack_rows(assessed_df, *assessed_df.columns[1:])


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    return unpack_rows(
        assess_quality(packed(docs, text=col("text")), rules, stop_words).filter("kept")
    )


def _with_counts(rows: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Return ``row`` and the counts the rules use. Characters are code points, and lines without words are ignored."""
    text = coalesce(col("row.text").cast("string"), lit(""))
    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    text_parts = {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Strip a-z and spaces once: they make up most of a text and match none of the three counted character classes.
        "marks": regexp_replace(text, "[a-z ]+", ""),
    }
    words, lines, remaining_chars = map(col, text_parts)
    count_exprs = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(remaining_chars, lit(SYMBOL_PATTERN)),
        "n_non_letters": regexp_count(remaining_chars, lit(r"[\p{Digit}\p{Punct}]")),
        "n_capitals": regexp_count(remaining_chars, lit(r"\p{Lu}")),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    counts = struct(
        *(value.cast("bigint").alias(name) for name, value in count_exprs.items())
    )
    # Expand the struct with a generator so that filter pushdown cannot copy the expression and evaluate it per count.
    return (
        rows.withColumns(text_parts)
        .select("row", counts.alias("counts"))
        .select("row", inline(array("counts")))
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. Each is sorted as a 64-bit integer, with its hash in the upper half and
    its start index in the lower. Only trigrams that share a hash are then compared by their words.
    """

    def encode_trigram(third_word: Column, start: Column) -> Column:
        return (
            shiftleft(xxhash64(words[start], words[start + 1], third_word), 32) + start
        )

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("start"))

    codes = transform(F.slice(words, 3, size(words)), encode_trigram)
    candidates = transform(
        _filter_repeated_items(codes, lambda code: shiftright(code, 32)), decode_trigram
    )
    starts = _filter_repeated_items(candidates, lambda trigram: trigram.words).start
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by key."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return _let(sort_array(items), keep_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
