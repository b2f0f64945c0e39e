"""Splitting and trimming of catalogue text.

Catalogue fields hold lists ("剧情 / 犯罪", "美国, 法国") and free text padded with all kinds
of Unicode white space. Java's ``\\s`` misses many of those characters, so the white-space
class is spelled out explicitly and used for both splitting words and stripping list items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() and str.strip() define it: tab, line feed,
# vertical tab, form feed, carriage return, U+001C-U+001F, space, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_WHITESPACE = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

_EDGE_WHITESPACE = f"^{UNICODE_WHITESPACE}+|{UNICODE_WHITESPACE}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def split_words(c: Column | str) -> Column:
    """Split text at runs of Unicode white space; empty pieces are dropped.

    Case and punctuation are kept, so ``The``, ``the`` and ``the,`` are three words.
    """
    return F.array_remove(F.split(_col(c), f"{UNICODE_WHITESPACE}+"), "")


def split_stripped(
    c: Column | str,
    separators: str = "[,/]",
    missing: tuple[str, ...] = ("", "Unknown"),
) -> Column:
    """Split a multi-value field into clean items.

    Splits at every separator, strips Unicode white space from each piece and drops
    pieces that end up empty; order and repeats are kept. A NULL value, or a value equal
    to one of ``missing``, gives an empty array. ``'A / B,C'`` -> ``[A, B, C]``.
    """
    value = _col(c)
    # Stripping the whole value once and letting each separator absorb the white space
    # around it equals stripping every piece, with one split instead of a regex per piece.
    around = f"{UNICODE_WHITESPACE}*{separators}{UNICODE_WHITESPACE}*"
    items = F.array_remove(F.split(strip_unicode(value), around), "")
    is_missing = value.isNull()
    for m in missing:
        is_missing = is_missing | (value == F.lit(m))
    return F.when(is_missing, F.array().cast("array<string>")).otherwise(items)


def split_keep_all(c: Column | str, separators: str = "[,/]") -> Column:
    """Split at every separator without trimming; empty pieces and 'Unknown' stay.

    ``'A, B/C'`` -> ``['A', ' B', 'C']``; ``'A/'`` -> ``['A', '']``. NULL gives ``['']``.
    """
    return F.split(F.coalesce(_col(c), F.lit("")), separators)


def token_count(
    c: Column | str, separator: str = ",", missing: tuple[str, ...] = ("", "Unknown")
) -> Column:
    """Number of pieces between separators, empty pieces included; 0 for a missing value."""
    value = _col(c)
    is_missing = value.isNull()
    for m in missing:
        is_missing = is_missing | (value == F.lit(m))
    return F.when(is_missing, F.lit(0)).otherwise(F.size(F.split(value, separator)))
