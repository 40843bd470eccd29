"""Full scans of the source tables: one typed-attribute JSON item per row.

An item maps attribute names to typed values such as ``{"S": "x"}``,
``{"N": "12"}``, ``{"BOOL": true}``, ``{"M": {...}}`` or ``{"L": [...]}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.timestamps import epoch_text_to_ts, iso_to_ts

#: Attributes that identify an item in reports, first present wins.
ITEM_KEY_ATTRIBUTES = ("id", "userId", "customerId", "pk", "pair")


def parse_items(df: DataFrame, item: str = "item") -> DataFrame:
    """Add ``doc`` (the item as VARIANT) and ``attrs`` (top-level attribute
    map, NULL when the item is not a JSON object)."""
    parsed = F.transform(F.array(F.try_parse_json(F.col(item))), lambda d: F.struct(
        d.alias("doc"), F.try_variant_get(d, "$", "map<string,variant>").alias("attrs")))[0]
    # A one-row generator keeps later expressions from re-parsing the item.
    return df.select("*", F.inline(F.array(parsed)))


def attribute(name, attrs: str = "attrs") -> Column:
    """A top-level typed value, by literal or column name."""
    key = F.lit(name) if isinstance(name, str) else name
    return F.element_at(F.col(attrs), key)


def tag(typed: Column, t: str, type_name: str = "string") -> Column:
    return F.try_variant_get(typed, f"$.{t}", type_name)


def s_value(name, attrs: str = "attrs") -> Column:
    return tag(attribute(name, attrs), "S")


def n_text(name, attrs: str = "attrs") -> Column:
    return tag(attribute(name, attrs), "N")


def item_key(attrs: str = "attrs") -> Column:
    """S value of the first present of id, userId, customerId, pk, pair."""
    return F.coalesce(*[s_value(a, attrs) for a in ITEM_KEY_ATTRIBUTES])


def attribute_count(attrs: str = "attrs") -> Column:
    return F.coalesce(F.size(F.col(attrs)), F.lit(0)).cast("int")


def version_value(typed: Column) -> Column:
    """N as epoch (milliseconds above 1e12, else seconds), S as ISO-8601."""
    return F.coalesce(epoch_text_to_ts(tag(typed, "N")), iso_to_ts(tag(typed, "S")))
