"""Text handling for wire records, posts and symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around symbols and list lines.
WHITE_SPACE = " \t\r\n\f\u000b"

# A decimal number on the wire: sign, digits, optional fraction and exponent.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A signed whole number.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

_DECIMAL_FIELD = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A whole trade wire line: a symbol with at least one character that is
# neither a comma nor white space, two decimal numbers and a whole number,
# joined by exactly three commas.
TRADE_LINE = (r"\A[^,]*[^,\s][^,]*," + _DECIMAL_FIELD + "," + _DECIMAL_FIELD
              + r",[+-]?[0-9]+\z")

# Separator between the quoted symbol and the quoted content of a post.
POST_SEPARATOR = '","'


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, CR, LF, FF, VT)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def display_symbol(c: Column) -> Column:
    """Symbol as shown and stored: trimmed and upper case."""
    return F.upper(strip_space(c))


def lookup_symbol(c: Column) -> Column:
    """Symbol as the post stream types it: trimmed and lower case."""
    return F.lower(strip_space(c))


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT)


def post_symbol_raw(value: Column) -> Column:
    """Text before the first '","' (all of it if absent), quotes removed."""
    return F.translate(F.substring_index(value, POST_SEPARATOR, 1), '"', "")


def post_content_raw(value: Column) -> Column:
    """Content by fixed offset: skip the symbol and its four quote characters.

    Starts at code point ``len(symbol_raw) + 5`` and drops the closing
    quote; empty when nothing is left.
    """
    sym_len = F.char_length(post_symbol_raw(value))
    return value.substr(sym_len + 5, F.char_length(value) - sym_len - 5)


# A whole post: a quoted symbol part without quotes, the separator, and a
# quoted content part of any characters (newlines included).
POST_FORM = r'(?s)\A"[^"]*",".*"\z'


def post_form(value: Column) -> tuple[Column, Column, Column]:
    """Split a post of the form ``"symbol","content"``.

    One anchored pattern checks the form.  The symbol part holds no double
    quote, so the first '","' ends it; the content runs from there to the
    closing quote.  Returns ``(well_formed, symbol_part, content_part)``;
    the parts are only meaningful where well formed.
    """
    sep = F.locate(POST_SEPARATOR, value)
    well_formed = value.rlike(POST_FORM)
    symbol_part = value.substr(F.lit(2), sep - 2)
    content_part = value.substr(sep + 3, F.char_length(value) - sep - 3)
    return well_formed, symbol_part, content_part
