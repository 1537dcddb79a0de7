"""String helpers for normalizing labels, splitting lines and decoding URL-encoded keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# LF, CR, CRLF, VT, FF, NEL, the line and paragraph separators, and U+001C to U+001E.
LINE_BREAK = r"[\v\x1c-\x1e](?:(?<=\r)\n)?"

# Unicode whitespace other than line breaks, plus the unit separator U+001F.
LINE_PADDING = (
    " \t\x1f\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def lower_label(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase, to normalize labels for comparison."""
    return F.lower(F.trim(text))


def upper_label(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def is_utf8(content: Column) -> Column:
    """Return whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def split_lines(content: Column) -> Column:
    """Split UTF-8 bytes into lines, keeping blank lines so that positions map to line numbers."""
    return F.split(content.cast("string"), LINE_BREAK)


def strip_line(line: Column | str) -> Column:
    """Strip leading and trailing whitespace from a single line."""
    return F.btrim(line, F.lit(LINE_PADDING))


def decode_url_key(key: Column) -> Column:
    """URL-decode once. An unescaped ``%`` is preserved and invalid bytes become U+FFFD."""
    escaped = F.regexp_replace(key, r"%(?!\p{XDigit}{2})", "%25")
    # An encoded surrogate is three invalid bytes, which the JVM would report as one.
    return F.url_decode(F.regexp_replace(escaped, r"(?i)%ED(?=%[AB]\p{XDigit})", "%FF"))
