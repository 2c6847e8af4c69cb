"""Text expressions: stripping, lengths, tokens and seeded ordering keys.

All of these compile to JVM expressions, so they stay inside whole-stage code
generation and never move text through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "strip": the Unicode White_Space set plus the
# information separators U+001C to U+001F, which Python's str.strip also treats
# as whitespace.  29 characters, in code-point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word: a maximal run of Unicode letters, digits or '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A classifier term token: such a run of two or more characters.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# A corpus-profiling token: an ASCII letter, then two or more ASCII letters or
# hyphens, with Unicode word boundaries on both sides.
NGRAM_PATTERN = r"(?U)\b[a-zA-Z][a-zA-Z-]{2,}\b"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove outer whitespace (see :data:`WHITESPACE`); null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the text is null or empty after stripping."""
    col = col_of(c)
    return col.isNull() | (F.length(strip_text(col)) == 0)


def char_count(c: str | Column) -> Column:
    """Unicode code points; a null text counts as empty."""
    return F.length(F.coalesce(col_of(c), F.lit(""))).cast("bigint")


def word_count(c: str | Column) -> Column:
    """Maximal runs of letters, digits or '_'; a null text counts as empty."""
    return F.regexp_count(F.coalesce(col_of(c), F.lit("")), F.lit(WORD_PATTERN)).cast("bigint")


def seeded_key(c: str | Column, seed: int | str, salt: str = "") -> Column:
    """Lower-case hex MD5 of ``seed || salt || ':' || text``.

    Ordering by this key, then by the text, gives a permutation that depends
    only on the seed and the text, never on partitioning.  Different salts
    give independent orders (a sample and a split must not share one).
    """
    prefix = f"{seed}{salt}:"
    return F.md5(F.concat(F.lit(prefix), col_of(c)))


def join_ids(ids: Column) -> Column:
    """Join an array of integer ids as text with '|'."""
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), "|")


def text_key(c: str | Column) -> Column:
    """A 32-byte identity key of a text, for groupings whose output never shows the text.

    Shuffling this key instead of texts of up to hundreds of kilobytes cuts the
    shuffle to a few dozen bytes per row; with SHA-256, two different texts
    share a key with probability about 2^-128 even among 2^64 texts.  Null
    stays null.
    """
    return F.sha2(col_of(c), 256)


def row_key(columns: list[str]) -> Column:
    """Identity key of a whole row (its JSON form, fixed field order), see :func:`text_key`."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
