"""Trimming, case folding and list splitting."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"
# The characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    + "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column, white_space: str = ASCII_WHITE_SPACE) -> Column:
    """Remove leading and trailing ``white_space`` characters."""
    return F.btrim(text, F.lit(white_space))


def tidy(text: Column, white_space: str = ASCII_WHITE_SPACE) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_to_null(strip(text, white_space))


def drop_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark from the line."""
    return F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire text, including any trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_list(text: Column, separator: str = "|") -> Column:
    """Split a delimited string into its non-empty elements, without trimming or deduplicating them."""
    return F.array_remove(F.split(text, re.escape(separator)), "")
