"""Plans over object-store version listings: restore, purge and undelete.

A listing has one row per object version or delete marker:
``bucket, object_key, version_id, is_latest, is_delete_marker,
last_modified, size, storage_class``.  The operators only plan; copying or
deleting objects is left to storage tooling that reads the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.functions.timestamps import console_to_ts

#: Compound extension treated as one when naming restored copies.
SNAPPY_PARQUET = ".snappy.parquet"


def restored_key(key="object_key", version="version_id") -> Column:
    """Insert '_restored_<version>' before the extension: '.snappy.parquet'
    counts as one extension, otherwise the text after the last '.'; a key
    without '.' gets the suffix at its end."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(version) if isinstance(version, str) else version
    suffix = F.concat(F.lit("_restored_"), v)
    n = F.length(k)
    snappy_base = F.substring(k, F.lit(1), n - F.lit(len(SNAPPY_PARQUET)))
    ext = F.substring_index(k, ".", -1)
    base = F.substring(k, F.lit(1), n - F.length(ext) - F.lit(1))
    return (F.when(k.endswith(SNAPPY_PARQUET), F.concat(snappy_base, suffix, F.lit(SNAPPY_PARQUET)))
             .when(k.contains("."), F.concat(base, suffix, F.lit("."), ext))
             .otherwise(F.concat(k, suffix)))


def restorable(inv: DataFrame) -> Column:
    return ~F.col("is_delete_marker") & ~F.col("is_latest")


def select_restorable_versions(inv: DataFrame, bucket: str, prefix: str,
                               start: str, end: str) -> DataFrame:
    """Non-current versions under ``prefix`` written within [start, end]."""
    return inv.where((F.col("bucket") == bucket) & F.col("object_key").startswith(prefix)
                     & restorable(inv)
                     & F.col("last_modified").between(F.lit(start).cast("timestamp"),
                                                      F.lit(end).cast("timestamp")))


def select_expired_versions(inv: DataFrame, cutoff: str) -> DataFrame:
    """Purge plan: non-current versions and markers modified before cutoff."""
    return inv.where(~F.col("is_latest")
                     & (F.col("last_modified") < F.lit(cutoff).cast("timestamp")))


def select_delete_markers(inv: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """Undelete plan: latest delete markers of keys that still hold at least
    one real version, with the number of such versions."""
    scoped = inv.where((F.col("bucket") == bucket) & F.col("object_key").startswith(prefix))
    per_key = scoped.groupBy("object_key").agg(
        F.count(F.when(~F.col("is_delete_marker"), 1)).alias("restorable_versions"),
        F.max(F.when(F.col("is_latest") & F.col("is_delete_marker"),
                     F.struct("version_id", "last_modified"))).alias("m"))
    return (per_key.where(F.col("m").isNotNull() & (F.col("restorable_versions") > 0))
                   .select("object_key", "m.version_id", "m.last_modified", "restorable_versions"))


def version_inventory_summary(inv: DataFrame) -> DataFrame:
    """Per object: versions, markers, stored bytes, time span, deleted now."""
    real = ~F.col("is_delete_marker")
    return inv.groupBy("bucket", "object_key").agg(
        F.count(F.when(real, 1)).alias("versions"),
        F.count(F.when(~real, 1)).alias("markers"),
        F.coalesce(F.sum(F.when(real, F.col("size"))), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        F.bool_or(F.col("is_latest") & F.col("is_delete_marker")).alias("is_deleted"))


def folder_prefix(prefix="prefix") -> Column:
    """A folder prefix with exactly one trailing '/'."""
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    return F.concat(F.regexp_replace(p, "/+$", ""), F.lit("/"))


def plan_restores(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Per restore request, every overwritten version in its window.

    Windows are console times with a UTC offset; an unreadable window gives
    no rows and a reversed one selects nothing.  Requests are few, so the
    join is an equi-join on bucket (the planner broadcasts the requests
    when their measured size allows) with the prefix and window as a filter.
    """
    req = requests.select("request_id", "bucket", folder_prefix("prefix").alias("folder"),
                          console_to_ts("window_start").alias("start_utc"),
                          console_to_ts("window_end").alias("end_utc"))
    req = req.where(F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull())
    cand = inv.where(restorable(inv)).select("bucket", "object_key", "version_id",
                                             "last_modified", "size")
    joined = req.join(cand, on="bucket").where(
        F.col("object_key").startswith(F.col("folder"))
        & F.col("last_modified").between(F.col("start_utc"), F.col("end_utc")))
    return joined.select("request_id", "bucket", "object_key", "version_id", "last_modified",
                         "size", restored_key().alias("restored_key"))


def retain_newest(snapshots: DataFrame, group: str, created: str, ident: str,
                  keep: int) -> DataFrame:
    """Rank items per group, newest first (ties by id, descending), and mark
    all but the newest ``keep`` for expiry."""
    w = Window.partitionBy(group).orderBy(F.col(created).desc(), F.col(ident).desc())
    ranked = snapshots.withColumn("rank", F.row_number().over(w))
    return ranked.withColumn("expire", F.col("rank") > keep)


def build_version_inventory(versions: DataFrame, markers: DataFrame) -> DataFrame:
    """One inventory of object versions and delete markers, flagged; markers
    carry no size or storage class."""
    v = versions.withColumn("is_delete_marker", F.lit(False))
    m = markers.withColumn("is_delete_marker", F.lit(True))
    return v.unionByName(m, allowMissingColumns=True)
