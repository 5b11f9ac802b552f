"""Split CSV text into records and fields.

Fields are comma-delimited, and records end in LF or CRLF. Fields containing a comma, quote or line
feed are double-quoted, with embedded quotes escaped by doubling. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# A quote opens a quoted field only at the start of the field, and only if a closing quote follows.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_IN_QUOTES}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"
# The UTF-8 byte order mark (BOM), decoded as UTF-8 and as Latin-1.
_BYTE_ORDER_MARKS = ("\N{BYTE ORDER MARK}", "\xef\xbb\xbf")


def encoding_name(is_valid_utf8: Column) -> Column:
    """Return UTF-8 if the entire file is valid UTF-8, otherwise Latin-1, which can decode any byte."""
    return F.when(is_valid_utf8, UTF_8).otherwise(LATIN_1)


def decode(data: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding returned by `encoding_name`."""
    return F.when(encoding == UTF_8, data.cast("string")).otherwise(
        F.decode(data, LATIN_1)
    )


def split_records(text: Column) -> Column:
    """Split a file's contents into records, header first, dropping any BOM and empty lines."""
    without_bom = [
        F.when(text.startswith(bom), F.substr(text, F.lit(len(bom) + 1)))
        for bom in _BYTE_ORDER_MARKS
    ]
    body = F.coalesce(*without_bom, text)
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD), 1), "")


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:(?:"{_IN_QUOTES}"|(?!"))[^,]*+,)*+"{_IN_QUOTES}\z')


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line contains an unescaped quote that could close a quoted field."""
    return ~line.rlike(rf"\A{_IN_QUOTES}\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its embedded quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
