"""Text normalization used on both sides of the city lookup.

All functions return :class:`~pyspark.sql.Column` expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.strip()`` sees it: tab, LF, VT, FF, CR,
# the information separators U+001C to U+001F, space, NEL, no-break space and
# the other Unicode space characters (29 code points, taken from the rule).
UNICODE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(UNICODE_SPACE))


def lookup_key(c: Column | str) -> Column:
    """Exact lookup key ``k1``: upper-cased by Unicode rules, then stripped."""
    return strip_unicode(F.upper(_col(c)))


def prefix_key(k1: Column | str) -> Column:
    """Prefix lookup key ``k2``: ``k1`` up to its first comma, stripped again."""
    return strip_unicode(F.substring_index(_col(k1), ",", 1))


def dictionary_key(c: Column | str) -> Column:
    """Key of a dictionary city field: stripped, then upper-cased."""
    return F.upper(strip_unicode(_col(c)))


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_blank_json(text: Column | str) -> Column:
    """True for text that is empty or holds only white space."""
    return strip_unicode(text) == ""
