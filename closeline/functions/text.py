"""Column builders for file paths and payload text.

All are plain Spark expressions, evaluated on executors inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that Python's str.strip() removes and that decoding trims from both ends:
# tab, LF, VT, FF, CR, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. U+FEFF (byte-order mark) is not included.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# File names the ingest considers: ending in .json or .txt, in any letter case.
PAYLOAD_NAME_PATTERN = r"(?i)\.(json|txt)$"


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def strip_extension(name: Column) -> Column:
    """File name without its last extension (the last '.' and what follows it).

    A name whose only '.' is its first character (such as '.json') keeps its whole
    name, as does a name with no '.'.
    """
    return F.regexp_replace(name, r"^(.+)\.[^.]*$", "$1")


def ticker_from_path(path: Column) -> Column:
    """The ticker a file holds: its file name minus the last extension."""
    return strip_extension(file_name(path))


def is_payload_name(path: Column) -> Column:
    """True for paths whose file name ends with .json or .txt in any letter case."""
    return file_name(path).rlike(PAYLOAD_NAME_PATTERN)


def _replace(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def decode_payload(content: Column) -> Column:
    """Bytes → the text the ingest parses.

    UTF-8 with invalid byte sequences dropped (a byte-order mark is valid and stays),
    CR LF and lone CR turned into LF, then white space stripped from both ends. A file
    that is already valid UTF-8 is never rewritten. In a file with invalid bytes, repair turns
    those into U+FFFD; genuine ones are escaped first, so that only the others are removed.
    """
    raw = content.cast("string")
    escaped = _replace(raw, ("\x10", "\x10E"), ("\ufffd", "\x10F"))
    repaired = _replace(F.make_valid_utf8(escaped), ("\ufffd", ""), ("\x10F", "\ufffd"), ("\x10E", "\x10"))
    valid = F.when(F.is_valid_utf8(raw), raw).otherwise(repaired)
    unix = F.when(F.instr(valid, "\r") > 0, F.regexp_replace(valid, "\r\n?", "\n")).otherwise(valid)
    return F.btrim(unix, F.lit(PY_WHITESPACE))
