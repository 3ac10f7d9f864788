"""Field parsing for CSV records. Quotes are escaped by doubling; backslashes are treated as literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'((?:"{_QUOTED_CONTENT}")?[^,]*+),'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = rf'^(?:{_CLOSED_FIELD},)*+"{_QUOTED_CONTENT}\z'


def split_fields(record: Column) -> Column:
    """Split a record into a variable-length array of fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote a field without trimming whitespace. Empty fields become null, whether quoted or not."""
    content = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), content)
        .otherwise(field)
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a quoted field is still open at the end of a physical line."""
    text = concat(lit('"'), line) if starts_inside else line
    return when(line.contains('"'), text.rlike(_ENDS_INSIDE_QUOTES)).otherwise(
        starts_inside
    )
