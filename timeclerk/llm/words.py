"""Words, as every operator of this package counts them.

A word is a run of characters other than the ASCII white space ``\\x20`` and
``\\x09`` to ``\\x0D``. ``bytes.split()`` splits UTF-8 text in just this way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for a null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_count(text: Column) -> Column:
    """Number of words, computed in the JVM; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; equal texts (a null counts as empty) share it."""
    return F.unhex(F.md5(text_or_empty(text)))
