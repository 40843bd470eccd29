"""Lake column names from raw attribute paths.

Rule: put '_' before every maximal run of ASCII capitals that does not start
at position 0 (a run at position 0 splits after its first letter, so
'HTTPCode' becomes 'h_ttpcode'), lower-case ASCII letters, replace each
non-overlapping '__' once by '_' from the left, then delete '-'.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
CAPITAL_RUN = r"(?<!^)([A-Z]+)"


def normalize_name_col(raw) -> Column:
    """The lake column name of a raw path, by the rule of this module."""
    c = F.col(raw) if isinstance(raw, str) else raw
    snake = F.regexp_replace(c, CAPITAL_RUN, "_$1")
    lowered = F.translate(snake, UPPER, LOWER)
    return F.replace(F.replace(lowered, F.lit("__"), F.lit("_")), F.lit("-"), F.lit(""))


_LOWER = str.maketrans(UPPER, LOWER)


@lru_cache(1 << 16)
def normalize_name(raw: str) -> str:
    """The same name for one raw path, inside a Python worker."""
    snake = re.sub(CAPITAL_RUN, r"_\1", raw)
    return snake.translate(_LOWER).replace("__", "_").replace("-", "")


def lake_name(spark: SparkSession, raw: str) -> str:
    """The lake name of one configured attribute or table."""
    return spark.range(1).select(normalize_name_col(F.lit(raw))).first()[0]


#: Names containing '_', three or more digits, '_' are list positions from
#: 100 up in flattened documents; the lake drops them.
DEEP_LIST_PATTERN = r"_\d{3,}_"


def is_deep_list_name(name) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return c.rlike(DEEP_LIST_PATTERN)
