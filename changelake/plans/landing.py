"""Landing of flattened documents as typed, flat lake rows.

The flow is the same for stream records and scanned items:

1. flatten each document into named leaves (old image excluded);
2. find the columns of the batch: names holding a non-NULL value in at
   least one record (all-NULL columns are dropped), minus deep list
   positions;
3. type each column by the catalog ('' becomes NULL first; names missing
   from the catalog stay text);
4. stamp ``timestamp_extracted`` and the ``date`` partition.

Only column names and the catalog reach the driver; rows stay distributed.
Per record the leaves become one JSON object that is parsed against the
batch schema, which is a hash lookup per field even for tables with
thousands of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changelake.functions.coerce import lake_type_name, typed_from_text
from changelake.functions.names import DEEP_LIST_PATTERN, is_deep_list_name
from changelake.operators.flatten import with_named_leaves, with_once

METADATA_COLUMNS = ("timestamp_extracted", "date")


def flatten_records(df: DataFrame, doc: str = "payload", prefix: str | None = None,
                    exclude=None) -> DataFrame:
    """Add ``leaves`` (the document's leaves as ``struct<name, value>``) to every
    record.

    Spark takes column names that differ only in case for one.  ASCII letters
    are lower case already; a name with other capitals is written in lower
    case as well and told apart by a checksum of its original.
    """
    from changelake.functions.documents import OLD_IMAGE
    ex = (OLD_IMAGE,) if exclude is None else exclude
    named = with_named_leaves(df, doc=doc, exclude=ex, prefix=prefix)
    return with_once(named, "leaves", F.transform("leaves", lambda e: F.struct(
        column_name(e["name"]).alias("name"), e["value"].alias("value"))))


def table_by_table(records: DataFrame) -> DataFrame:
    """Records of one table side by side in each partition.  Once they are cached,
    the write of a table skips the parts that hold only others."""
    return records.sortWithinPartitions("target_table")


def column_name(name: Column) -> Column:
    """A lake name as a column of a table, unlike all others in any case."""
    lower = F.lower(name)
    checksum = F.lower(F.hex(F.crc32(name.cast("binary"))))
    return F.when(lower != name, F.concat(lower, F.lit("_"), checksum)).otherwise(name)


def batch_columns(flat: DataFrame, by: str | None = None, prune_deep: bool = True) -> DataFrame:
    """Distinct column names holding a non-NULL value, per ``by`` if given."""
    keep = [by] if by else []
    long = flat.select(*keep, F.explode("leaves").alias("l"))
    cols = long.where(F.col("l.value").isNotNull()).select(*keep, F.col("l.name").alias("name"))
    if prune_deep:
        cols = cols.where(~is_deep_list_name("name"))
    return cols.distinct()


#: A table's values at list positions from 100 up lie in a long table beside it.
DEEP_SUFFIX = "_deep"


def deep_values(flat: DataFrame, extracted: Column, keep: list[str] = ()) -> DataFrame:
    """The values that a wide table has no columns for, as written, one per row:
    ``event_id, column_name, value, timestamp_extracted, date``.  NULL and ''
    are left out, as both read as NULL in the wide table."""
    event_id = F.filter("leaves", lambda e: e["name"] == "event_id")
    long = flat.select(*keep, F.get(event_id, F.lit(0))["value"].alias("event_id"), extracted.alias("timestamp_extracted"),
                       F.date_format(extracted, "yyyy-MM-dd").alias("date"), F.explode("leaves").alias("leaf"))
    return long.where(is_deep_list_name("leaf.name") & (F.col("leaf.value") != "")).select(
        *keep, "event_id", F.col("leaf.name").alias("column_name"), "leaf.value", "timestamp_extracted", "date")


def column_names(flat: DataFrame, prune_deep: bool = True) -> list[str]:
    """The batch's column names, collected: bounded by the table's width."""
    return sorted(r[0] for r in batch_columns(flat, prune_deep=prune_deep).collect())


def catalog_types(specs: DataFrame, target_table: str) -> dict[str, str]:
    """Declared type per column of one table (configuration, collected)."""
    rows = (specs.where(F.col("target_table") == target_table)
                 .select("column_name", "data_type").distinct().collect())
    return {r[0]: r[1] for r in rows}


def catalog_comments(specs: DataFrame, target_table: str) -> dict[str, str | None]:
    rows = (specs.where(F.col("target_table") == target_table)
                 .select("column_name", "comment").distinct().collect())
    return {r[0]: r[1] for r in rows}


def leaves_as_struct(columns: list[str]) -> Column:
    """The leaves of each record as one struct of text fields, '' as NULL."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    entries = F.transform("leaves", lambda e: F.struct(
        e["name"].alias("k"), F.nullif(e["value"], F.lit("")).alias("v")))
    return F.from_json(F.to_json(F.map_from_entries(entries)), schema)


#: Text of an integer outside its type's range; it lands as NULL.
OUT_OF_RANGE = "out of range"
_TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_RANGES = {"int": (-2147483648, 2147483647),
           "bigint": (-9223372036854775808, 9223372036854775807)}


def canonical_text(value: Column, type_name: Column) -> Column:
    """A leaf's text in the canonical form of its lake type.

    Numbers: fraction truncated toward zero, NULL or unparsable text gives
    '0', an integer out of range gives a marker that lands as NULL.
    Booleans 'true'/'false'; timestamps and dates as ISO text in UTC; other
    text unchanged.  One expression serves every column, so a table of
    thousands of columns needs no per-column parsing code.
    """
    from changelake.functions.timestamps import number_text

    def with_num(num: Column) -> Column:
        trunc = F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num))

        def integer(t: str) -> Column:
            lo, hi = _RANGES[t]
            return (F.when(num.isNull(), F.lit("0"))
                     .when((trunc >= F.lit(lo)) & (trunc <= F.lit(hi)), trunc.cast("string"))
                     .otherwise(F.lit(OUT_OF_RANGE)))

        double = F.when(num.isNull(), F.lit("0")).otherwise(
            F.trim(value).try_cast("double").cast("string"))
        return (F.when(type_name == "int", integer("int"))
                 .when(type_name == "bigint", integer("bigint"))
                 .when(type_name == "double", double)
                 .when(type_name == "boolean",
                       typed_from_text(value, "boolean").cast("string"))
                 .when(type_name == "timestamp",
                       F.date_format(typed_from_text(value, "timestamp"), _TS_TEXT))
                 .when(type_name == "date", typed_from_text(value, "date").cast("string"))
                 .otherwise(value))

    numeric = type_name.isin("int", "bigint", "double")
    typed = F.transform(F.array(F.when(numeric, number_text(value))), with_num)[0]
    return F.when(type_name == "string", value).otherwise(typed)


def type_of(name: Column, types: dict[str, str]) -> Column:
    """The type of a named column, 'string' unless given.  Spark looks names up in
    a hash set per type, whereas a map would be searched from its start for
    every leaf, which is slow in a table of thousands of columns."""
    found = [F.when(name.isin([c for c, own in types.items() if own == t]), F.lit(t))
             for t in sorted(set(types.values()) - {"string"})]
    return F.coalesce(*found, F.lit("string"))


def _final(c: str, t: str, row: str) -> Column:
    """A column cast from its canonical text; written as SQL because a wide
    table has thousands of them."""
    name = c.replace("`", "``")
    v = f"{row}.`{name}`"
    if t in ("int", "bigint", "double"):
        v = f"IF({v} IS NULL, CAST(0 AS {t}), TRY_CAST({v} AS {t}))"
    elif t != "string":
        v = f"CAST({v} AS {t})"
    return F.expr(f"{v} AS `{name}`")


def typed_columns(columns: list[str], types: dict[str, str], row: str = "__row",
                  fill_zero: bool = True) -> list[Column]:
    """Each column typed by the catalog, text when not declared (per-column
    parsing; for narrow projections)."""
    out = []
    for c in columns:
        t = lake_type_name(types.get(c))
        out.append(typed_from_text(F.col(row)[c], t, fill_zero=fill_zero).alias(c))
    return out


def land(flat: DataFrame, columns: list[str], types: dict[str, str],
         extracted: Column, keep: list[str] = (), fill_zero: bool = True) -> DataFrame:
    """Typed flat rows with ``timestamp_extracted`` and ``date`` ('yyyy-MM-dd'
    text of the UTC extraction day, unless the catalog types it).

    Every leaf is first put in the canonical text of its column's type
    (:func:`canonical_text`); the record then becomes one struct and each
    column needs only a plain cast.  A numeric column the record lacks
    reads as 0.
    """
    data_cols = [c for c in columns if c not in METADATA_COLUMNS]
    lake_types = {c: lake_type_name(types.get(c)) for c in data_cols}
    schema = StructType([StructField(c, StringType()) for c in data_cols])
    # Type and value are bound first, as the canonical text refers to them often.
    bound = F.transform("leaves", lambda e: F.struct(
        e["name"].alias("k"), F.nullif(e["value"], F.lit("")).alias("v"), type_of(e["name"], lake_types).alias("t")))
    entries = F.transform(bound, lambda e: F.struct(e["k"].alias("k"), canonical_text(e["v"], e["t"]).alias("v")))
    row = F.from_json(F.to_json(F.map_from_entries(entries)), schema)
    rows = flat.select(*keep, extracted.alias("timestamp_extracted"), row.alias("__row"))
    date_type = lake_type_name(types.get("date", "string"))
    date = F.date_format("timestamp_extracted", "yyyy-MM-dd")
    if date_type != "string":
        date = typed_from_text(date, date_type)
    if not fill_zero:
        cols = typed_columns(data_cols, types)
    else:
        cols = [_final(c, lake_types[c], "__row") for c in data_cols]
    return rows.select(*keep, *cols, "timestamp_extracted", date.alias("date"))


def lake_schema(columns: list[str], types: dict[str, str]) -> list[tuple[str, str]]:
    """(name, lake type) of a landed table, metadata columns last."""
    out = [(c, lake_type_name(types.get(c))) for c in columns if c not in METADATA_COLUMNS]
    out.append(("timestamp_extracted", lake_type_name(types.get("timestamp_extracted",
                                                                "timestamp"))))
    out.append(("date", lake_type_name(types.get("date", "string"))))
    return out


__all__ = ["DEEP_LIST_PATTERN", "batch_columns", "catalog_types", "column_names",
           "flatten_records", "land", "lake_schema", "typed_columns"]


def normalize_blanks(df: DataFrame, mode: str = "to_null") -> DataFrame:
    """Text columns: '' becomes NULL (``to_null``), or NULL becomes ''
    (``to_empty``, the older loader's behaviour)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if mode == "to_null":
        return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    if mode == "to_empty":
        return df.na.fill("", subset=text)
    raise ValueError(f"unknown mode {mode!r}")
