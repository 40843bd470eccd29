"""Flattened views of change records: one leaf per row, or one name per leaf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.documents import OLD_IMAGE, leaves, named_leaves, text_leaves


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once per row.

    It comes out of a one-row generator.  As a plain column it would be computed
    again in every filter on it, also in those that Spark derives by itself when
    the column is exploded.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*rest, F.inline(F.array(F.struct(value.alias(name)))))


def with_named_leaves(df: DataFrame, doc: str = "payload", exclude=(OLD_IMAGE,),
                      prefix: str | None = None, out: str = "leaves") -> DataFrame:
    """Add ``out``: the document's leaves as ``struct<name, path, value>``,
    one per normalised name (the raw path sorting first wins a collision)."""
    return with_once(df, out, named_leaves(text_leaves(doc, exclude=exclude, prefix=prefix)))


def with_raw_leaves(df: DataFrame, doc: str = "payload", exclude=(OLD_IMAGE,),
                    prefix: str | None = None, out: str = "leaves") -> DataFrame:
    """Add ``out``: every raw leaf as ``struct<path, value>`` (VARIANT value)."""
    return with_once(df, out, leaves(doc, exclude=exclude, prefix=prefix))


def explode_leaves(df: DataFrame, keep: list[str], leaves_col: str = "leaves") -> DataFrame:
    """Long form: one row per record and leaf, with ``keep`` columns copied."""
    return (df.select(*keep, F.explode(leaves_col).alias("__leaf"))
              .select(*keep, "__leaf.*"))
