"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader applies one schema to all files by position, but each upload has its own header.
These expressions keep a record as an array of fields, so that columns can be resolved by name.

The dialect is RFC 4180: records end at LF or CRLF. Inside double quotes, commas and line breaks are
data and a doubled quote is an escaped quote. Backslashes, quotes inside unquoted fields and unclosed quotes
have no special meaning. The patterns use atomic groups and possessive quantifiers to avoid backtracking, so
stack usage does not grow with field length. They behave identically in Java and Python, so files are split
into chunks with the same grammar that parses them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOM = "\N{BYTE ORDER MARK}"
_QUOTED_CONTENT = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'"?((?<="){_QUOTED_CONTENT}(?=",)|(?>[^,]*))"?,'

THROUGH_CLOSING_QUOTE = f'{_QUOTED_CONTENT}"'

# An opening quote must be at the start of a field. Only the file's first field can follow a byte-order mark.
_QUOTED = rf'(?<![^,\n])"{THROUGH_CLOSING_QUOTE}'
_QUOTED_AFTER_BOM = rf'(?<=\A{_BOM})"{THROUGH_CLOSING_QUOTE}'

# A record can start anywhere except at a leading byte-order mark or a line terminator.
_RECORD = rf'(?!\A{_BOM})(?:(?>[^"\r\n]+)|{_QUOTED}|{_QUOTED_AFTER_BOM}|"|\r(?!\n))++'

# These match only if every quoted field is closed, so reading more input cannot change where a match ends.
THROUGH_RECORD_END = rf'(?:[^"\n]++|{_QUOTED}|(?<=[^,\n])")*+\n'
THROUGH_HEADER = rf'\A(?:(?!{_BOM})(?:\r?\n)*+|{_BOM}(?:(?!")(?:\r?\n)*+|{_QUOTED_AFTER_BOM})){THROUGH_RECORD_END}'


def records(content: Column) -> Column:
    """Split CSV text into an array of raw records, including the header."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Callers need only `unescape` the fields they use."""
    regex_fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_field(field: Column) -> Column:
    """Unescape a field, returning null if it is empty, whether quoted or not."""
    return F.when(field != "", unescape(field))


def header(content: Column) -> Column:
    """Return the lowercased column names from the first record, or an empty array if there are no records."""
    first_record = F.regexp_extract(content, _RECORD, 0)
    names = F.transform(F.array_remove(F.array(first_record), ""), fields)
    return F.transform(F.flatten(names), lambda name: F.lower(unescape(name)))


def find_missing_columns(
    header_columns: Column, expected_columns: tuple[str, ...]
) -> Column:
    """Return the expected columns that are missing from a header, in their expected order."""
    return F.array_except(F.lit(list(expected_columns)), header_columns)
