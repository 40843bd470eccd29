"""Column type inference for flattened attributes.

``infer_types_from_values`` looks at the values a column holds, as the
auto-schema backfill does; ``declared_type_from_suffix`` reads the type tag
at the end of a raw flattened name, as the older loader did.  Both are one
grouped aggregation over the long form of the leaves, so Spark combines
per partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.timestamps import iso_to_ts

# Integer text: optional sign, no leading zero unless all zeros, blanks around.
INTEGER_PATTERN = r"^\s*[+-]?(0+|[1-9]\d*)\s*$"
# A number with a decimal point or an exponent.
FRACTION_PATTERN = r"^\s*[+-]?(\d+\.\d*|\.\d+|\d+(\.\d*)?[eE][+-]?\d+|\.\d+[eE][+-]?\d+)\s*$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"
# Values that count as absent.
IGNORED_VALUES = ("", "None")
# A name holding the whole word 'date' is never numeric.
DATE_WORD_PATTERN = r"(^|_)date(_|$)"

INT_MIN, INT_MAX = -2147483648, 2147483647


def _datetime(text: Column) -> Column:
    return F.coalesce(iso_to_ts(text),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(text, F.lit("dd-MM-yyyy HH:mm:ss")))


def infer_types_from_values(long: DataFrame, keys: list[str], name: str = "name",
                            value: str = "value") -> DataFrame:
    """Inferred type per ``keys`` + column name from its text values.

    Rules, after ignoring NULL, '' and 'None': all integers give 'int' when
    minimum and maximum fit 32 bits, else 'bigint'; all numbers with any
    fraction or exponent give 'double'; all 'true'/'false' (any case) give
    'boolean' -- the numeric step is skipped when 'date' is a whole word of
    the name; then all date-times give 'date' if all are midnight, else
    'timestamp' ('string' for a column named 'date'); otherwise 'string'.
    """
    v = F.col(value)
    kept = v.isNotNull() & ~v.isin(*IGNORED_VALUES)
    is_int = v.rlike(INTEGER_PATTERN)
    is_frac = v.rlike(FRACTION_PATTERN)
    ts = _datetime(v)
    num = F.trim(v).try_cast("decimal(38,0)")

    def every(cond: Column) -> Column:
        # NULL (no kept value) counts as false below.
        return F.coalesce(F.bool_and(F.when(kept, cond)), F.lit(False))

    agg = long.groupBy(*keys, name).agg(
        every(is_int).alias("all_int"),
        every(is_int | is_frac).alias("all_num"),
        every(v.rlike(BOOLEAN_PATTERN)).alias("all_bool"),
        every(ts.isNotNull()).alias("all_dt"),
        every(ts == F.date_trunc("day", ts)).alias("all_midnight"),
        F.min(F.when(kept & is_int, num)).alias("lo"),
        F.max(F.when(kept & is_int, num)).alias("hi"))
    numeric_ok = ~F.col(name).rlike(DATE_WORD_PATTERN)
    fits = (F.col("lo") >= INT_MIN) & (F.col("hi") <= INT_MAX)
    inferred = (F.when(numeric_ok & F.col("all_int"), F.when(fits, "int").otherwise("bigint"))
                 .when(numeric_ok & F.col("all_num"), "double")
                 .when(numeric_ok & F.col("all_bool"), "boolean")
                 .when(F.col("all_dt") & (F.col(name) != "date"),
                       F.when(F.col("all_midnight"), "date").otherwise("timestamp"))
                 .otherwise("string"))
    return agg.select(*keys, name, inferred.alias("inferred_type"))


INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
#: Epoch-millisecond attributes the older loader typed as timestamps.
EPOCH_ATTRIBUTES = ("createdAt", "updatedAt")


def declared_type_from_suffix(long: DataFrame, keys: list[str], path: str = "path",
                              value: str = "value") -> DataFrame:
    """Declared type per raw path from its type tag.

    '_BOOL' is boolean; '_N' is timestamp for createdAt/updatedAt, else int
    when every non-NULL value is integer text, else string; '_S' is
    timestamp when the path contains '_date_time', else date when it
    contains '_date_'; everything else is string.
    """
    p, v = F.col(path), F.col(value)
    agg = long.groupBy(*keys, path).agg(
        F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_TEXT))).alias("all_int"))
    epoch = F.lit(False)
    for a in EPOCH_ATTRIBUTES:
        epoch = epoch | (p == f"{a}_N") | p.endswith(f"_{a}_N")
    declared = (F.when(p.endswith("_BOOL"), "boolean")
                 .when(p.endswith("_N"), F.when(epoch, "timestamp")
                       .when(F.coalesce("all_int", F.lit(True)), "int").otherwise("string"))
                 .when(p.endswith("_S"), F.when(p.contains("_date_time"), "timestamp")
                       .when(p.contains("_date_"), "date").otherwise("string"))
                 .otherwise("string"))
    return agg.select(*keys, path, declared.alias("declared_type"))
