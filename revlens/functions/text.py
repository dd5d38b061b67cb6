"""Column expressions over review text: blank test and tokens.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; the few array lambdas are per-element helpers only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as the tokenizer sees it: the White_Space property
# (space, tab, newline, no-break space, ideographic space, ...) plus the four
# ASCII information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = "(?U)" + WHITESPACE_CLASS + "+"
_NON_WS = r"(?U)[^\s\x{1c}-\x{1f}]"
_EDGE_WS = "(?U)^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"
# Leading or trailing ASCII punctuation (the 32 characters of POSIX punct).
_EDGE_PUNCT = r"^\p{Punct}+|\p{Punct}+$"


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text.  Never null."""
    return text.isNull() | ~text.rlike(_NON_WS)


def strip_token(tok: Column) -> Column:
    """Strip outer ASCII punctuation unless fewer than 3 characters remain,
    so emoticons such as ``:)`` and ``<3`` survive."""
    stripped = F.regexp_replace(tok, _EDGE_PUNCT, "")
    return F.when(F.length(stripped) < 3, tok).otherwise(stripped)


def tokens(text: Column) -> Column:
    """The scorer's tokens of ``text`` as an array, in text order.

    Splits on runs of Unicode white space (no empty pieces) and strips outer
    punctuation of each piece.  Meant for non-blank text; blank text gives a
    one-element array and should be filtered with :func:`is_blank` first."""
    pieces = F.split(F.regexp_replace(text, _EDGE_WS, ""), _WS_RUN)
    return F.transform(pieces, strip_token)


def is_all_caps(tok: Column) -> Column:
    """Equals its upper case and differs from its lower case."""
    return (tok == F.upper(tok)) & (tok != F.lower(tok))


def preview(text: Column, width: int) -> Column:
    """The first ``width`` Unicode code points of ``text``; null stays null."""
    return F.substring(text, 1, width)
