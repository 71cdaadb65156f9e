"""Parse CSV text with an unknown number of columns.

Spark's CSV reader needs one schema for all files, whereas each dealer sheet has its own columns.
The regexes use possessive quantifiers to run in linear time and avoid stack overflow on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted field only at the start of a field; anywhere else it is a literal.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|")++'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"

# The same grammar for a file chunk, where a quoted field may not close until a later chunk.
_COMPLETE_TOKEN = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|(?<=[^,\r\n])")'


def csv_records(content: Column) -> Column:
    """Split CSV content into records. Empty lines are skipped; quoted fields may span lines."""
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.regexp_extract_all(without_bom.otherwise(content), F.lit(_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them, leaving values otherwise unchanged."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def ends_in_quotes(lines: Column, *, starts_in_quotes: bool) -> Column:
    """Check whether a chunk of complete lines ends inside a quoted field."""
    return _restore_open_quote(lines, starts_in_quotes).rlike(
        rf'\A(?:{_COMPLETE_TOKEN}|[\r\n])*+"'
    )


def closes_quotes(lines: Column) -> Column:
    """Check whether a chunk that starts inside a quoted field contains the closing quote."""
    return _restore_open_quote(lines, True).rlike(rf"\A{_QUOTED}")


def rest_of_record(lines: Column) -> Column:
    """Extract the rest of the current record from a chunk that starts inside a quoted field."""
    remainder = F.regexp_extract(
        _restore_open_quote(lines, True), rf"\A{_COMPLETE_TOKEN}*+[\r\n]", 0
    )
    return F.coalesce(F.substr(F.nullif(remainder, F.lit("")), F.lit(3)), lines)


def _restore_open_quote(lines: Column, in_quotes: bool) -> Column:
    return F.concat(F.lit('"x'), lines) if in_quotes else lines


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )
