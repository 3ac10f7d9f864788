"""Strict JSON parsing that preserves numeric literals exactly.

This works around two ``from_json`` limitations. It parses numbers as doubles, losing precision on large amounts, so
numbers are quoted first. It also ignores trailing content after the first value, so each document is parsed as the
first element of an array whose second element is a sentinel that must match the document's hash.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    split,
    when,
    xxhash64,
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_UNESCAPED_TEXT = r'[^"\\\x00-\x1f]*+'
# Skip numbers followed by a colon: quoting them would turn them into valid keys.
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?!\s*+:)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def build_member_projections(
    json_col: str, keys: Sequence[str], usually_numbers: Collection[str] = ()
) -> list[dict[str, Column]]:
    """Build a sequence of projections ending in ``members``, a string array of the values of the top-level ``keys``.

    The array is null unless ``json_col`` contains exactly one JSON object. Documents in the expected layout (only
    these keys, in this order, with no escapes) take a single-regex fast path that bypasses the JSON parser.
    """
    text = col(json_col)
    value_patterns = (
        f"({_NUMBER})" if key in usually_numbers else f'"({_UNESCAPED_TEXT})"'
        for key in keys
    )
    fast_path_pattern = (
        r"^\{"
        + ", ?".join(
            f'"{key}": ?{pattern}' for key, pattern in zip(keys, value_patterns)
        )
        + r"\}\z"
    )
    tab_separated = regexp_replace(
        text,
        fast_path_pattern,
        "\t".join(f"${group + 1}" for group in range(len(keys))),
    )
    is_fast_path = col("tab_separated") != text

    quoted_numbers = regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    sentinel = concat(lit(f'{{"{keys[0]}":"'), _hash(text), lit('"}'))
    parsed = _parse_pair(
        quoted_numbers,
        sentinel,
        f"struct<{', '.join(f'`{key}`: string' for key in keys)}>",
    )
    body, parsed_sentinel = _extract_valid_pair(col("parsed"))
    is_object = body.isNotNull() & (parsed_sentinel[keys[0]] == _hash(text))

    members = when(is_fast_path, split("tab_separated", "\t")).when(
        is_object, array(*(body[key] for key in keys))
    )
    return [
        {"tab_separated": tab_separated},
        {"parsed": when(~is_fast_path, parsed)},
        {"members": members},
    ]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any type."""
    _, parsed_sentinel = _extract_valid_pair(_parse_pair(text, _hash(text), "string"))
    return parsed_sentinel.eqNullSafe(_hash(text))


def _hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_pair(first: Column, second: Column, element_type: str) -> Column:
    wrapped = concat(lit('{"pair":['), first, lit(","), second, lit("]}"))
    return from_json(
        wrapped, f"pair array<{element_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _extract_valid_pair(parsed: Column) -> tuple[Column, Column]:
    """Return both elements of the pair, or nulls if the parser flagged the record as corrupt."""
    pair = when(parsed["corrupt"].isNull(), parsed["pair"])
    return get(pair, 0), get(pair, 1)
