"""Parsing of RFC 4180 CSV stored in a string column.

Spark's CSV reader assumes one header for all files. Each fetched document has its own header, and quoted
fields may span lines, so records and fields are split with regular expressions instead. The patterns
never backtrack, and an unclosed quote corrupts only its own field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from daymark.functions.columns import ColumnOrName, column

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_records(document: ColumnOrName) -> Column:
    """Split a CSV document into record strings, skipping empty lines and any leading byte order mark."""
    text = column(document)
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return regexp_extract_all(without_bom, lit(_RECORD_PATTERN), 0)


def split_csv_record(record: ColumnOrName) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    text = column(record)
    quote_aware_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(text.contains('"'), quote_aware_fields).otherwise(split(text, ","))


def unquoted(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
