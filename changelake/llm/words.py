"""The one definition of a word that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = "\t\n\v\f\r"


def words(text: str | Column) -> Column:
    """The words of a text in order; NULL has none.

    Splitting at one plain character is several times faster than at a
    pattern, so the other blanks become spaces first.
    """
    spaced = F.coalesce(text, F.lit(""))
    for blank in _BLANKS:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " ", -1), "")


def count_words(text: str | Column) -> Column:
    """Number of words of a text; NULL has 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
