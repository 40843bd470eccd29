"""Reports over object version listings, restore requests and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.timestamps import console_to_ts
from changelake.operators import versions as ov
from changelake.plans.restore import restore_rows, restored_rows, versions_without_rows
from changelake.session import lake_session, work_dir
from changelake.sinks.lake import read_back, write_table
from changelake.sources.tables import read_table

LAKE_BUCKET = "lake-raw-zone-test"
RAW_PREFIX = "raw/"
RESTORE_WINDOW = ("2024-03-01 00:00:00", "2024-05-31 23:59:59")
PURGE_CUTOFF = "2024-07-01 00:00:00"
SNAPSHOTS_KEPT = 90


def _inv(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(lake_session(spark), base_dir, "object_versions")


def select_restorable_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-current versions under the raw folder written in the window."""
    sel = ov.select_restorable_versions(_inv(spark, base_dir), LAKE_BUCKET, RAW_PREFIX,
                                        *RESTORE_WINDOW)
    return sel.select("object_key", "version_id", "last_modified", "size")


def derive_restored_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name of the copy each restorable version would be restored to."""
    inv = _inv(spark, base_dir)
    return inv.where(ov.restorable(inv)).select("bucket", "object_key", "version_id",
                                                ov.restored_key().alias("restored_key"))


def select_expired_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purge plan of old non-current versions and markers."""
    return ov.select_expired_versions(_inv(spark, base_dir), PURGE_CUTOFF).select(
        "bucket", "object_key", "version_id", "is_delete_marker", "last_modified")


def select_delete_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undelete plan for the raw folder."""
    return ov.select_delete_markers(_inv(spark, base_dir), LAKE_BUCKET, RAW_PREFIX)


def version_inventory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history summary per object."""
    return ov.version_inventory_summary(_inv(spark, base_dir))


def parse_console_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restore windows converted from console time text to UTC."""
    req = read_table(lake_session(spark), base_dir, "restore_requests")
    return req.select("request_id", console_to_ts("window_start").alias("start_utc"),
                      console_to_ts("window_end").alias("end_utc"))


def restore_object_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restore plan of every request, written as a table storage tooling
    copies from, and returned as read back."""
    req = read_table(lake_session(spark), base_dir, "restore_requests")
    plan = ov.plan_restores(req, _inv(spark, base_dir))
    path = work_dir(spark, "restore_plan")
    write_table(plan, path, mode="append")
    return read_back(spark, path, plan.schema)


def restore_object_versions_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the rows of all requested versions to their lake tables, write
    the versions that brought none, and list the restored rows."""
    req = read_table(lake_session(spark), base_dir, "restore_requests")
    plan = ov.plan_restores(req, _inv(spark, base_dir))
    contents = read_table(spark, base_dir, "version_rows")
    root = work_dir(spark, "restored_lake")
    tables = restore_rows(plan, contents, f"{root}/tables")
    write_table(versions_without_rows(plan, contents), f"{root}/versions_without_rows")
    return restored_rows(spark, f"{root}/tables", tables).select(
        "lake_table", "bucket", "object_key", "version_id", "restored_key", "row_number", "record")


def retain_newest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manual snapshots per cluster, ranked newest first; beyond the newest
    90 they are marked to expire."""
    snaps = read_table(lake_session(spark), base_dir, "db_snapshots")
    manual = snaps.where(F.col("snapshot_type") == "manual")
    ranked = ov.retain_newest(manual, "cluster_id", "created_at", "snapshot_id", SNAPSHOTS_KEPT)
    return ranked.select("snapshot_id", "cluster_id", "created_at",
                         F.col("rank").cast("int"), "expire")


# Reference SQL (DuckDB, input tables as views) stating what each report
# returns; the tests compare the reports with it.
SELECT_RESTORABLE_VERSIONS_SQL = """
SELECT object_key, version_id, last_modified, size FROM object_versions
WHERE bucket = 'lake-raw-zone-test' AND starts_with(object_key, 'raw/')
  AND NOT is_delete_marker AND NOT is_latest
  AND last_modified BETWEEN TIMESTAMPTZ '2024-03-01 00:00:00+00'
                        AND TIMESTAMPTZ '2024-05-31 23:59:59+00'"""

DERIVE_RESTORED_KEYS_SQL = """
SELECT bucket, object_key, version_id,
  CASE WHEN suffix(object_key, '.snappy.parquet')
         THEN left(object_key, length(object_key) - 15) || '_restored_' || version_id
              || '.snappy.parquet'
       WHEN contains(object_key, '.')
         THEN left(object_key, length(object_key)
                   - length(regexp_extract(object_key, '\\.([^.]*)$', 1)) - 1)
              || '_restored_' || version_id || '.'
              || regexp_extract(object_key, '\\.([^.]*)$', 1)
       ELSE object_key || '_restored_' || version_id END AS restored_key
FROM object_versions WHERE NOT is_latest AND NOT is_delete_marker"""

SELECT_EXPIRED_VERSIONS_SQL = """
SELECT bucket, object_key, version_id, is_delete_marker, last_modified FROM object_versions
WHERE last_modified < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT is_latest"""

SELECT_DELETE_MARKERS_SQL = """
WITH scoped AS (
  SELECT * FROM object_versions
  WHERE bucket = 'lake-raw-zone-test' AND starts_with(object_key, 'raw/')),
k AS (SELECT object_key, count(*) FILTER (WHERE NOT is_delete_marker) AS n
      FROM scoped GROUP BY 1)
SELECT s.object_key, s.version_id, s.last_modified, k.n AS restorable_versions
FROM scoped s JOIN k USING (object_key)
WHERE s.is_delete_marker AND s.is_latest AND k.n > 0"""

VERSION_INVENTORY_SUMMARY_SQL = """
SELECT bucket, object_key,
       count(*) FILTER (WHERE NOT is_delete_marker) AS versions,
       count(*) FILTER (WHERE is_delete_marker) AS markers,
       coalesce(sum(size) FILTER (WHERE NOT is_delete_marker), 0) AS total_bytes,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified,
       bool_or(is_latest AND is_delete_marker) AS is_deleted
FROM object_versions GROUP BY 1, 2"""

RETAIN_NEWEST_SNAPSHOTS_SQL = """
SELECT snapshot_id, cluster_id, created_at, CAST(rn AS INTEGER) AS rank, rn > 90 AS expire
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id
                                   ORDER BY created_at DESC, snapshot_id DESC) AS rn
      FROM db_snapshots WHERE snapshot_type = 'manual') s"""


def _console_sql(col: str) -> str:
    """DuckDB: console time text with a UTC offset, as a UTC timestamp."""
    return (f"CASE WHEN regexp_full_match({col}, "
            r"'[A-Za-z]+ \d{1,2}, \d{4}, \d{2}:\d{2}:\d{2} \(UTC[+-]\d{2}:\d{2}\)') "
            f"THEN TRY_STRPTIME(regexp_extract({col}, '^(.*) \\(UTC', 1), '%B %d, %Y, %H:%M:%S') "
            f"- (CASE WHEN regexp_extract({col}, 'UTC([+-])', 1) = '-' THEN -1 ELSE 1 END) "
            f"* (CAST(regexp_extract({col}, 'UTC[+-](\\d{{2}})', 1) AS INTEGER) * INTERVAL 1 HOUR "
            f"+ CAST(regexp_extract({col}, 'UTC[+-]\\d{{2}}:(\\d{{2}})', 1) AS INTEGER) "
            f"* INTERVAL 1 MINUTE) END")


PARSE_CONSOLE_TIMESTAMPS_SQL = f"""
SELECT request_id, {_console_sql('window_start')} AS start_utc,
       {_console_sql('window_end')} AS end_utc
FROM restore_requests"""

_RESTORED_KEY_SQL = """
  CASE WHEN suffix(v.object_key, '.snappy.parquet')
         THEN left(v.object_key, length(v.object_key) - 15) || '_restored_' || v.version_id
              || '.snappy.parquet'
       WHEN contains(v.object_key, '.')
         THEN left(v.object_key, length(v.object_key)
                   - length(regexp_extract(v.object_key, '\\.([^.]*)$', 1)) - 1)
              || '_restored_' || v.version_id || '.'
              || regexp_extract(v.object_key, '\\.([^.]*)$', 1)
       ELSE v.object_key || '_restored_' || v.version_id END"""

RESTORE_OBJECT_VERSIONS_SQL = f"""
WITH r AS (
  SELECT request_id, bucket, regexp_replace(prefix, '/+$', '') || '/' AS folder,
         {_console_sql('window_start')} AS start_utc, {_console_sql('window_end')} AS end_utc
  FROM restore_requests)
SELECT r.request_id, v.bucket, v.object_key, v.version_id, v.last_modified, v.size,
       {_RESTORED_KEY_SQL} AS restored_key
FROM r JOIN object_versions v
  ON v.bucket = r.bucket AND starts_with(v.object_key, r.folder)
 AND NOT v.is_delete_marker AND NOT v.is_latest
 AND v.last_modified BETWEEN r.start_utc AND r.end_utc"""


RESTORE_OBJECT_VERSIONS_ROWS_SQL = f"""
WITH plan AS (SELECT DISTINCT bucket, object_key, version_id, restored_key FROM ({RESTORE_OBJECT_VERSIONS_SQL}))
SELECT split_part(object_key, '/', 2) AS lake_table, bucket, object_key, version_id, restored_key, row_number, record
FROM version_rows JOIN plan USING (bucket, object_key, version_id)"""
