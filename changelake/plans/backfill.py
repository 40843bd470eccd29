"""Backfill of lake tables from a full scan of a source table.

Scanned items are shaped like insert change records: attributes become
new-image columns, the key is copied to the keys column and the event source
is 'aws:backfill'.  The partition of a row is the UTC day of its
``updatedAt`` read as epoch milliseconds when it is a number, otherwise the
run day.  One distributed write replaces both the paged and the bulk modes
of older loaders; an overwrite replaces only the partitions the backfill
produces.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.names import lake_name
from changelake.functions.timestamps import epoch_millis_text_to_ts
from changelake.plans import landing
from changelake.sinks.lake import side_by_side, write_table
from changelake.sources import items as it

NEW_IMAGE_ROOT = "dynamodb_NewImage"
BACKFILL_SOURCE = "aws:backfill"
WRITE_MODES = ("append", "overwrite")


def backfill_date(as_of: str) -> Column:
    """UTC day of ``updatedAt`` as epoch milliseconds, else the run day."""
    ms = epoch_millis_text_to_ts(it.n_text("updatedAt"))
    return F.coalesce(F.to_date(ms), F.to_date(F.lit(as_of)))


def items_as_changes(items: DataFrame, key_attribute: str | None, as_of: str) -> DataFrame:
    """Parsed items with their leaves under the new-image prefix, the key
    value, the event source and the partition day."""
    parsed = it.parse_items(items)
    flat = landing.flatten_records(parsed, doc="doc", prefix=NEW_IMAGE_ROOT, exclude=())
    key = it.s_value(key_attribute) if key_attribute else F.lit(None).cast("string")
    return flat.select("leaves", key.alias("__key"), backfill_date(as_of).alias("__date"))


def typed_backfill_rows(changes: DataFrame, columns: list[str], types: dict[str, str],
                        key_attribute: str | None, as_of: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed lake rows of the backfill (catalog or inferred ``types``), with the
    columns of ``changes`` named in ``keep``."""
    key_col = f"dynamodb_keys_{lake_name(changes.sparkSession, key_attribute)}_s" if key_attribute else None
    rows = landing.land(changes, [c for c in columns if c != key_col], types,
                        F.lit(as_of).cast("timestamp"), keep=["__key", "__date", *keep])
    extra = {"event_source": F.lit(BACKFILL_SOURCE), "date": F.col("__date")}
    if key_col:
        extra[key_col] = F.col("__key")
    return rows.withColumns(extra).drop("__key", "__date")


def backfill_table(items: DataFrame, types: dict[str, str] | None, key_attribute: str | None,
                   path: str, mode: str, as_of: str, audit: tuple[Observation, Observation] | None = None,
                   infer=None) -> DataFrame:
    """Write a backfill of ``items`` to the lake table at ``path``.

    ``mode`` is 'append', or 'overwrite' to replace only the partitions
    present in the backfill; a whole-table overwrite is refused.  With
    ``audit`` (two observations) items read and rows written are counted
    while the write runs, with no extra pass over the data.  When
    ``types`` is None the types come from ``infer(long_leaves)``.
    Returns the written rows (not re-read).
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported write mode {mode!r}")
    if audit is not None:
        items = items.observe(audit[0], F.count(F.lit(1)).alias("items_read"))
    changes = items_as_changes(items, key_attribute, as_of).persist()
    columns = landing.column_names(changes)
    if types is None:
        types = infer(changes)
    rows = typed_backfill_rows(changes, columns, types, key_attribute, as_of)
    written = rows if audit is None else rows.observe(
        audit[1], F.count(F.lit(1)).alias("rows_written"))
    write_table(written, path, mode=mode, partition_by=["date"])
    changes.unpersist()
    return rows


#: Backfilled rows keep the item's own update time, whatever type the catalog
#: gives the attribute.
UPDATED_COLUMN = "source_updated_at"
#: Table of the items read and rows written by every backfill, per target table.
AUDIT = "_backfill_audit"


def backfill_tables_since(items: DataFrame, routes: DataFrame, types: dict[str, dict[str, str]], root: str,
                          start: dt.datetime, as_of: str) -> dict[str, StructType]:
    """Append all items updated after ``start`` (UTC) to the tables of their
    routes under ``root``, partitioned by the day of their update.

    The scan is read and parsed once for all tables.  Items without a readable
    ``updatedAt`` are left out, repeated ones stay repeated.  Returns the schema
    of every table written; items read and rows written are appended to the
    audit table.
    """
    spark = items.sparkSession
    keys = {r.target_table: r.key_attribute for r in routes.select("target_table", "key_attribute").collect()}
    sources = routes.select(F.col("source_table").alias("table_name"), "target_table", "key_attribute")
    read = Observation()
    parsed = it.parse_items(items).join(sources, "table_name").observe(read, F.count("*").alias("all"), *[
        F.count_if(F.col("target_table") == table).alias(table) for table in keys])
    recent = (parsed.withColumn(UPDATED_COLUMN, it.version_value(it.attribute("updatedAt")))
              .where(F.col(UPDATED_COLUMN) > F.lit(start)))
    changes = landing.flatten_records(recent, doc="doc", prefix=NEW_IMAGE_ROOT, exclude=()).select(
        "target_table", "leaves", UPDATED_COLUMN, it.s_value(F.col("key_attribute")).alias("__key"),
        F.to_date(UPDATED_COLUMN).alias("__date")).persist()
    columns: dict[str, list[str]] = {}
    for table, name in landing.batch_columns(changes, by="target_table").collect():
        columns.setdefault(table, []).append(name)

    def write(table: str) -> tuple[StructType, int]:
        rows = typed_backfill_rows(changes.where(F.col("target_table") == table), sorted(columns[table]),
                                   types.get(table, {}), keys[table], as_of, keep=(UPDATED_COLUMN,))
        written = Observation()
        write_table(rows.observe(written, F.count("*").alias("rows")), f"{root}/{table}", partition_by=["date"])
        return rows.schema, written.get["rows"]

    try:
        done = dict(zip(columns, side_by_side(spark, [partial(write, t) for t in columns])))
    finally:
        changes.unpersist()
    audit = [(table, read.get[table], done[table][1] if table in done else 0) for table in keys]
    write_table(spark.createDataFrame(audit, "target_table string, items_read long, rows_written long")
                .withColumn("run_at", F.lit(as_of).cast("timestamp")), f"{root}/{AUDIT}")
    return {table: schema for table, (schema, _) in done.items()}
