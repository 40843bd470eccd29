"""Catalog-type coercion of text values, as the lake loader applies it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.functions.casts import try_cast

from changelake.functions import timestamps as ts

#: Catalog types the lake writes as such; every other declared type is text.
LAKE_TYPES = ("int", "bigint", "double", "string", "boolean", "timestamp", "date")

_INT_RANGE = {"int": (-2147483648, 2147483647),
              "bigint": (-9223372036854775808, 9223372036854775807)}


def lake_type(declared) -> Column:
    """A declared catalog type reduced to one the lake writes."""
    d = F.lower(F.trim(F.col(declared) if isinstance(declared, str) else declared))
    return F.when(d.isin(*LAKE_TYPES), d).otherwise(F.lit("string"))


def lake_type_name(declared: str | None) -> str:
    d = (declared or "").strip().lower()
    return d if d in LAKE_TYPES else "string"


def integer_from_text(text, type_name: str = "int", fill_zero: bool = True) -> Column:
    """Number text to an integer type: fraction truncated toward zero, NULL,
    missing or unparsable text gives 0 (or NULL when ``fill_zero`` is off),
    a value outside the type's range gives NULL."""
    num = ts.number_text(text)
    lo, hi = _INT_RANGE[type_name]
    truncated = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))
    in_range = F.when((truncated >= F.lit(lo)) & (truncated <= F.lit(hi)),
                      truncated.cast(type_name))
    if not fill_zero:
        return in_range
    return F.when(num.isNull(), F.lit(0).cast(type_name)).otherwise(in_range)


def double_from_text(text, fill_zero: bool = True) -> Column:
    num = ts.number_text(text)
    val = try_cast(F.trim(F.col(text) if isinstance(text, str) else text), "double")
    val = F.when(num.isNotNull(), val)
    return F.coalesce(val, F.lit(0.0)) if fill_zero else val


def boolean_from_text(text) -> Column:
    """'true'/'false' in any case; anything else NULL (never truthiness)."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def timestamp_from_text(text) -> Column:
    """Epoch number (milliseconds above 1e12, else seconds) or ISO-8601 text."""
    return ts.version_text_to_ts(text)


def date_from_text(text) -> Column:
    return F.to_date(timestamp_from_text(text))


def typed_from_text(text, type_name: str, fill_zero: bool = True) -> Column:
    """Cast lake text to a catalog type by the loader's rules."""
    t = lake_type_name(type_name)
    if t in ("int", "bigint"):
        return integer_from_text(text, t, fill_zero=fill_zero)
    if t == "double":
        return double_from_text(text, fill_zero=fill_zero)
    if t == "boolean":
        return boolean_from_text(text)
    if t == "timestamp":
        return timestamp_from_text(text)
    if t == "date":
        return date_from_text(text)
    c = F.col(text) if isinstance(text, str) else text
    return c.cast("string")
