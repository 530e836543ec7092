"""Parse RFC 4180 CSV text in a string column using Spark's built-in regex functions.

`from_csv` needs one schema for all rows and one record per row. Incoming files each have their own
header and may contain quoted line breaks, so they are parsed here. All quantifiers are possessive, so
matching takes linear time and constant stack space regardless of file or field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_QUOTED_FIELD = r'(?:"[^"]*+")++'
_FIELD = rf'(?>{_QUOTED_FIELD}|(?:[^",\r\n]++|\r(?!\n))*+)'
_WELL_QUOTED_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
# Complete fields followed by an unterminated quoted field. Quotes inside unquoted fields are literal.
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
# A field and its trailing comma. The capture group excludes any enclosing quotes.
_FIELD_BEFORE_COMMA = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Check whether every quote opens a field, closes one, or is escaped by doubling inside one."""
    return text.rlike(_WELL_QUOTED_FILE)


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES)


def has_record(text: Column) -> Column:
    """Check whether the text contains anything other than line terminators."""
    return text.rlike(r"[^\r\n]|\r(?!\n)")


def header_of(text: Column) -> Column:
    """Parse the first record of correctly quoted CSV text into an array of fields."""
    return fields_of(regexp_extract(text, _RECORD, 0))


def records_of(text: Column) -> Column:
    """Parse correctly quoted CSV text into one field array per record, skipping the header and empty lines."""
    records = regexp_extract_all(text, lit(_RECORD), 0)
    return transform(F.filter(records, lambda _, index: index > 0), fields_of)


def field_count(record: Column) -> Column:
    """Count the fields in a CSV record."""
    return regexp_count(concat(record, lit(",")), lit(_FIELD_BEFORE_COMMA))


def fields_of(record: Column) -> Column:
    """Split a CSV record into fields, removing enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_BEFORE_COMMA), 1
    )
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(record.contains('"'), unescaped).otherwise(split(record, ","))
