"""Closing the gaps between lake tables and a full scan of their source.

Both sides are compared key by key.  Items that a table lacks are appended like
insertions, keys that vanished at the source like deletions; what cannot be
decided is only reported.  Landed rows never change.  Every row keeps the state
that its change gave the item, so the comparison reads one column and keys are
compared exactly as written.  A run that stops half way leaves fewer gaps for
the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.latest import latest_by_key, sequence_order
from changelake.operators.reconcile import source_keys
from changelake.plans import landing
from changelake.plans.backfill import BACKFILL_SOURCE
from changelake.plans.ingest import write_tables
from changelake.session import checkpointed
from changelake.sinks.lake import read_if_exists
from changelake.sources import items as it
from changelake.sources.stream import attach_routes, has_new_image, route_key, version_of

#: Column of a landed row with what its change says about the item.
STATE_COLUMN = "item_state"
_STATE = ("struct<item_key: string, version: timestamp, is_tombstone: boolean, arrival_ts: timestamp, "
          "sequence_number: string, shard_id: string, event_id: string>")

MISSING_IN_LAKE, MISSING_IN_SOURCE, DELETED_IN_LAKE = "missing_in_lake", "missing_in_source", "deleted_in_lake"
INSERT, DELETE, REPORT = "insert", "delete", "report"


def land_with_state(changes: DataFrame, types: dict[str, dict[str, str]], root: str) -> None:
    """Append decoded change records, joined to their routes, to their typed
    tables; ``version`` may be given, else it is read from the record."""
    version = F.when(F.col("version_attribute").isNotNull(), version_of("payload", F.col("version_attribute")))
    if "version" in changes.columns:
        version = F.coalesce("version", version)
    state = F.struct(
        route_key("payload", F.col("key_attribute"), F.col("key_location")).alias("item_key"), version.alias("version"),
        (~has_new_image()).alias("is_tombstone"), "arrival_ts", "sequence_number", "shard_id", "event_id")
    flat = landing.flatten_records(landing.table_by_table(changes)).select(
        "target_table", "arrival_ts", "leaves", state.alias(STATE_COLUMN))
    flat = flat.persist()
    try:
        write_tables(flat, types, root, "append", ["date"], keep=[STATE_COLUMN])
    finally:
        flat.unpersist()


def lake_state(spark: SparkSession, root: str, tables: list[str], as_of: str) -> DataFrame:
    """The current state of every key of the tables, by the latest-row rule."""
    found = [(t, read_if_exists(spark, f"{root}/{t}", f"{STATE_COLUMN} {_STATE}, date string")) for t in tables]
    rows = [df.select(F.lit(t).alias("target_table"), f"{STATE_COLUMN}.*") for t, df in found if df is not None]
    if not rows:
        rows = [spark.createDataFrame([], f"target_table string, {STATE_COLUMN} {_STATE}").select(
            "target_table", f"{STATE_COLUMN}.*")]
    order = [F.col("arrival_ts"), *sequence_order(), F.col("shard_id"), F.col("event_id")]
    return latest_by_key(reduce(DataFrame.unionByName, rows), ["target_table", "item_key"], "version", as_of,
                         keep=["version", "is_tombstone", "arrival_ts"], tie_breakers=order)


def find_gaps(items: DataFrame, routes: DataFrame, state: DataFrame) -> DataFrame:
    """Keys on which source and lake disagree, and what to do about each:
    ``target_table, item_key, issue, action`` and the lake's ``lake_version``.

    A key that the source lacks counts as deleted only if the table's deletions
    carry keys and its last change arrived before the scan began.
    """
    scans = items.groupBy(F.col("table_name").alias("source_table")).agg(F.min("scanned_at").alias("scanned_from"))
    config = routes.select("target_table", "source_table", "key_location").join(scans, "source_table", "left")
    in_source = source_keys(items, routes).withColumn("in_source", F.lit(True))
    in_lake = state.where(F.col("item_key").isNotNull())
    known, deleted = F.col("in_source").isNotNull(), F.col("is_tombstone")
    issue = (F.when(known & deleted.isNull(), MISSING_IN_LAKE).when(known & deleted, DELETED_IN_LAKE)
             .when(~known & ~deleted, MISSING_IN_SOURCE))
    vanished = (F.col("key_location") == "keys") & (F.col("arrival_ts") < F.col("scanned_from"))
    action = (F.when(F.col("issue") == MISSING_IN_LAKE, INSERT)
              .when((F.col("issue") == MISSING_IN_SOURCE) & vanished, DELETE).otherwise(REPORT))
    return (in_source.join(in_lake, ["target_table", "item_key"], "full_outer").withColumn("issue", issue)
            .where(F.col("issue").isNotNull()).join(config, "target_table")
            .select("target_table", "item_key", "issue", action.alias("action"),
                    F.col("version").alias("lake_version"), "scanned_from"))


def _change(event_name: str, key_attribute: Column, key: Column, new_image: Column | None = None) -> Column:
    """The text of a change record made by the repair."""
    keys = F.to_json(F.create_map(key_attribute, F.struct(key.alias("S"))))
    image = [F.lit(',"NewImage":'), new_image] if new_image is not None else []
    return F.concat(F.lit(f'{{"eventName":"{event_name}","eventSource":"{BACKFILL_SOURCE}","dynamodb":{{"Keys":'),
                    keys, *image, F.lit("}}"))


def missing_items(items: DataFrame, routes: DataFrame, gaps: DataFrame) -> DataFrame:
    """The source item to append for every key to insert: the one with the
    greatest version, where a missing version counts as greatest."""
    sources = routes.select(F.col("source_table").alias("table_name"), "target_table", "key_attribute",
                            "version_attribute")
    version = F.when(F.col("version_attribute").isNotNull(),
                     it.version_value(it.attribute(F.col("version_attribute"))))
    rows = it.parse_items(items).join(sources, "table_name").select(
        "target_table", it.s_value(F.col("key_attribute")).alias("item_key"), version.alias("version"), "item")
    wanted = gaps.where(F.col("action") == INSERT).select("target_table", "item_key")
    greatest = F.max(F.struct(F.col("version").isNull().alias("unknown"), "version", "item")).alias("i")
    return (rows.join(wanted, ["target_table", "item_key"], "left_semi")
            .groupBy("target_table", "item_key").agg(greatest).select("target_table", "item_key", "i.version", "i.item"))


def close_gaps(items: DataFrame, routes: DataFrame, types: dict[str, dict[str, str]], root: str,
               as_of: str) -> DataFrame:
    """Repair the tables of ``routes`` under ``root`` and compare them again.

    Returns every gap found: ``target_table, item_key, issue, action, version``
    (the appended item's).  Raises if the second comparison still lists a key
    that the repair should have settled.
    """
    spark = items.sparkSession
    tables = [r[0] for r in routes.select("target_table").collect()]
    gaps = checkpointed(find_gaps(items, routes, lake_state(spark, root, tables, as_of)))
    added = checkpointed(missing_items(items, routes, gaps))
    now = F.lit(as_of).cast("timestamp")
    inserted = added.join(routes, "target_table").select(
        "route", _change("INSERT", F.col("key_attribute"), F.col("item_key"), F.col("item")).alias("record"),
        now.alias("arrival_ts"), F.lit(None).cast("timestamp").alias("version"))
    # A deletion must outrank every row the lake holds of its key.
    deleted = gaps.where(F.col("action") == DELETE).join(routes, "target_table").select(
        "route", _change("REMOVE", F.col("key_attribute"), F.col("item_key")).alias("record"),
        F.greatest(now, "scanned_from").alias("arrival_ts"), F.greatest(now, "lake_version").alias("version"))
    none = F.lit(None).cast("string")
    changes = inserted.unionByName(deleted).select(
        "route", "arrival_ts", "version", F.try_parse_json("record").alias("payload"),
        none.alias("sequence_number"), none.alias("shard_id"), none.alias("event_id"))
    land_with_state(attach_routes(changes, routes), types, root)
    left = find_gaps(items, routes, lake_state(spark, root, tables, as_of))
    settled = gaps.where(F.col("action") != REPORT).select("target_table", "item_key")
    unsettled = left.join(settled, ["target_table", "item_key"], "left_semi").count()
    if unsettled:
        raise RuntimeError(f"{unsettled} keys still differ after the repair of {root}")
    return gaps.join(added.select("target_table", "item_key", "version"), ["target_table", "item_key"], "left").select(
        "target_table", "item_key", "issue", "action", "version")
