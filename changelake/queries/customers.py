"""Reports over the landed customer change log (``customer_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.operators import timeline as tl
from changelake.session import DEFAULT_AS_OF, lake_session
from changelake.sources.tables import read_table

#: First landing day the timelines consider.
TIMELINE_START = "2021-04-01"
#: First day of the fixed reporting calendar.
CALENDAR_START = "2024-01-01"


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.changes_from_log(read_table(lake_session(spark), base_dir, "customer_log"))


def flag_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed change, flagged when it is a deletion (blank image)."""
    log = read_table(lake_session(spark), base_dir, "customer_log")
    return log.select("event_id", "dynamodb_keys_id_s", "date", "event_name",
                      tl.is_deletion("dynamodb_new_image_id_s", "dynamodb_new_image_status_s")
                      .alias("is_tombstone"))


def filter_timeline_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes the bounded timeline may use."""
    rows = tl.filter_timeline_source(_changes(spark, base_dir), TIMELINE_START, DEFAULT_AS_OF)
    return rows.select("event_id", "entity_id", "status", "old_status", "type", "updated_at",
                       "timestamp_extracted", "date")


def distinct_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed changes removed on the seven timeline columns."""
    return tl.distinct_changes(_changes(spark, base_dir)).select(
        "date", "entity_id", "status", "old_status", "updated_at", "type", "timestamp_extracted")


def status_first_entered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest time each customer entered each status."""
    return tl.status_first_entered(_changes(spark, base_dir))


def daily_status_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last status of each customer on each day it changed."""
    return tl.daily_status_winner(_changes(spark, base_dir))


def entity_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day each customer changed."""
    return tl.entity_bounds(_changes(spark, base_dir))


def entity_day_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer and day between its first and last change."""
    return tl.entity_day_spine(tl.entity_bounds(_changes(spark, base_dir)))


def calendar_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with every day of the reporting calendar."""
    entities = _changes(spark, base_dir).select("entity_id").distinct()
    return tl.calendar_spine(entities, CALENDAR_START, DEFAULT_AS_OF)


def deleted_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers deleted and not re-created in a later partition."""
    return tl.deleted_entities(_changes(spark, base_dir), DEFAULT_AS_OF)


def excluded_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers left out of the calendar timeline."""
    return tl.excluded_entities(_changes(spark, base_dir), DEFAULT_AS_OF)


def classify_onboarding_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting label, group and segment of every status and type pair."""
    pairs = _changes(spark, base_dir).select("status", "type").distinct()
    return tl.classify_status(pairs).select("status", "type", "status_label", "status_group",
                                            "customer_type")


def calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of every distinct change time."""
    times = (_changes(spark, base_dir).select("updated_at")
             .where(F.col("updated_at").isNotNull()).distinct())
    return tl.calendar_parts(times, "updated_at")


def onboarding_timeline_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily onboarding status of every customer from its first to its last
    status change, ordered by customer and day."""
    out = tl.status_timeline_bounded(_changes(spark, base_dir), TIMELINE_START, DEFAULT_AS_OF)
    return tl.order_timeline(out)


def onboarding_timeline_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily onboarding status of every live customer on the calendar."""
    return tl.status_timeline_calendar(_changes(spark, base_dir), CALENDAR_START, DEFAULT_AS_OF)


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per status on the run day, with an ALL total."""
    return tl.status_counts(tl.statuses_on(_changes(spark, base_dir), DEFAULT_AS_OF))


def latest_customer_log_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest landed row per customer: greatest version (missing counts as
    the run time), then extraction time, then partition, then the smallest
    event id.  Uses a rank-1 window, which Spark limits per partition
    before the shuffle."""
    ch = _changes(spark, base_dir)
    w = Window.partitionBy("entity_id").orderBy(
        F.coalesce("updated_at", F.lit(DEFAULT_AS_OF).cast("timestamp")).desc(),
        F.col("timestamp_extracted").desc(), F.col("date").desc(), F.col("event_id").asc())
    top = ch.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    return top.select("entity_id", "status", "updated_at", "event_id",
                      tl.is_deletion().alias("is_deletion"))


# Reference SQL (DuckDB, input tables as views) stating what each report
# returns; the tests compare the reports with it.
_DELETION = ("(coalesce(dynamodb_new_image_id_s, '') = '' "
             "AND coalesce(dynamodb_new_image_status_s, '') = '')")
_LABEL = "CASE WHEN coalesce({0}, '') = '' THEN 'UNKNOWN' ELSE {0} END"
_RUN_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

FLAG_TOMBSTONES_SQL = f"""
SELECT event_id, dynamodb_keys_id_s, date, event_name, {_DELETION} AS is_tombstone
FROM customer_log"""

FILTER_TIMELINE_SOURCE_SQL = f"""
SELECT event_id, dynamodb_keys_id_s AS entity_id, dynamodb_new_image_status_s AS status,
       dynamodb_old_image_status_s AS old_status, dynamodb_new_image_type_s AS type,
       dynamodb_new_image_updated_at_n AS updated_at, timestamp_extracted, date
FROM customer_log
WHERE date BETWEEN DATE '2021-04-01' AND DATE '2025-01-01'
  AND CAST(dynamodb_new_image_created_at_n AS DATE) < DATE '2025-01-01'
  AND NOT {_DELETION}"""

DISTINCT_CHANGES_SQL = """
SELECT DISTINCT date, dynamodb_keys_id_s AS entity_id, dynamodb_new_image_status_s AS status,
       dynamodb_old_image_status_s AS old_status, dynamodb_new_image_updated_at_n AS updated_at,
       dynamodb_new_image_type_s AS type, timestamp_extracted
FROM customer_log"""

STATUS_FIRST_ENTERED_SQL = f"""
SELECT dynamodb_keys_id_s AS entity_id, dynamodb_new_image_status_s AS status,
       min(dynamodb_new_image_updated_at_n) AS first_entered, count(*) AS changes
FROM customer_log WHERE NOT {_DELETION}
GROUP BY 1, 2"""

DAILY_STATUS_WINNER_SQL = f"""
WITH r AS (
  SELECT dynamodb_keys_id_s AS entity_id,
         CAST(dynamodb_new_image_updated_at_n AS DATE) AS status_date,
         dynamodb_new_image_status_s AS status, dynamodb_new_image_updated_at_n AS updated_at,
         row_number() OVER (PARTITION BY dynamodb_keys_id_s,
                                         CAST(dynamodb_new_image_updated_at_n AS DATE)
           ORDER BY dynamodb_new_image_updated_at_n DESC, timestamp_extracted DESC, date DESC,
                    dynamodb_new_image_status_s DESC NULLS LAST) AS rn
  FROM customer_log
  WHERE NOT {_DELETION} AND dynamodb_new_image_updated_at_n IS NOT NULL)
SELECT entity_id, status_date, {_LABEL.format('status')} AS status, updated_at
FROM r WHERE rn = 1"""

ENTITY_BOUNDS_SQL = f"""
SELECT dynamodb_keys_id_s AS entity_id,
       CAST(min(dynamodb_new_image_updated_at_n) AS DATE) AS first_day,
       CAST(max(dynamodb_new_image_updated_at_n) AS DATE) AS last_day, count(*) AS changes
FROM customer_log
WHERE NOT {_DELETION} AND dynamodb_new_image_updated_at_n IS NOT NULL
GROUP BY 1"""

ENTITY_DAY_SPINE_SQL = f"""
WITH b AS ({ENTITY_BOUNDS_SQL})
SELECT entity_id, CAST(d AS DATE) AS day
FROM b, unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                               INTERVAL 1 DAY)) AS t(d)"""

CALENDAR_SPINE_SQL = """
SELECT e.entity_id, CAST(d AS DATE) AS day
FROM (SELECT DISTINCT dynamodb_keys_id_s AS entity_id FROM customer_log) e,
     unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY))
     AS t(d)"""

_LATEST_ROWS = f"""
SELECT *, {_DELETION} AS is_deletion,
       row_number() OVER (PARTITION BY dynamodb_keys_id_s
         ORDER BY coalesce(dynamodb_new_image_updated_at_n, {_RUN_TS}) DESC,
                  timestamp_extracted DESC, date DESC, event_id DESC) AS rn,
       max(date) OVER (PARTITION BY dynamodb_keys_id_s) AS last_date
FROM {{src}}"""

DELETED_ENTITIES_SQL = f"""
WITH r AS ({_LATEST_ROWS.format(src='customer_log')})
SELECT dynamodb_keys_id_s AS entity_id, date AS deleted_on, timestamp_extracted AS deleted_at
FROM r WHERE rn = 1 AND is_deletion AND last_date <= date"""

EXCLUDED_ENTITIES_SQL = f"""
SELECT entity_id FROM ({DELETED_ENTITIES_SQL})
UNION
SELECT dynamodb_keys_id_s FROM customer_log
WHERE CAST(dynamodb_new_image_created_at_n AS DATE) = DATE '2025-01-01'
  AND dynamodb_keys_id_s IS NOT NULL"""

CLASSIFY_ONBOARDING_STATUS_SQL = f"""
SELECT status, type, {_LABEL.format('status')} AS status_label,
  CASE WHEN status IN ('AWAITING_APPROVAL', 'AWAITING_BANK_ACCOUNT_CREATION',
                       'AWAITING_MANUAL_REVIEW', 'AWAITING_SUBMISSION') THEN 'Started Onboarding'
       WHEN status = 'APPROVED' THEN 'Completed Onboarding'
       WHEN status = 'CEASED' THEN 'Ceased'
       WHEN status = 'REJECTED' THEN 'Rejected'
       ELSE 'Unknown' END AS status_group,
  CASE WHEN coalesce(type, '') = '' THEN 'UNKNOWN' WHEN type = 'DEFAULT' THEN 'NORMAL'
       WHEN type = 'EXCLUSIVE' THEN 'VIP' END AS customer_type
FROM (SELECT DISTINCT dynamodb_new_image_status_s AS status, dynamodb_new_image_type_s AS type
      FROM customer_log) p"""

CALENDAR_PARTS_SQL = """
SELECT updated_at, CAST(day(updated_at) AS INTEGER) AS day,
       CAST(month(updated_at) AS INTEGER) AS month, CAST(quarter(updated_at) AS INTEGER) AS quarter,
       CAST(year(updated_at) AS INTEGER) AS year, date_trunc('day', updated_at) AS day_start
FROM (SELECT DISTINCT dynamodb_new_image_updated_at_n AS updated_at FROM customer_log
      WHERE dynamodb_new_image_updated_at_n IS NOT NULL) t"""

LATEST_CUSTOMER_LOG_STATE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dynamodb_keys_id_s
    ORDER BY coalesce(dynamodb_new_image_updated_at_n, {_RUN_TS}) DESC,
             timestamp_extracted DESC, date DESC, event_id ASC) AS rn
  FROM customer_log)
SELECT dynamodb_keys_id_s AS entity_id, dynamodb_new_image_status_s AS status,
       dynamodb_new_image_updated_at_n AS updated_at, event_id, {_DELETION} AS is_deletion
FROM r WHERE rn = 1"""

# Dated daily winners of the timelines over the rows of CTE ``src``.
_WINNERS = """
fe AS (
  SELECT *, min(updated_at) OVER (PARTITION BY entity_id, status) AS first_entered FROM src),
ranked AS (
  SELECT entity_id, CAST(first_entered AS DATE) AS day, status,
         row_number() OVER (PARTITION BY entity_id, CAST(first_entered AS DATE)
           ORDER BY updated_at DESC NULLS LAST, timestamp_extracted DESC, date DESC,
                    status DESC NULLS LAST) AS rn
  FROM fe WHERE first_entered IS NOT NULL),
winners AS (
  SELECT entity_id, day, CASE WHEN coalesce(status, '') = '' THEN 'UNKNOWN' ELSE status END
         AS status FROM ranked WHERE rn = 1)"""

_SRC_COLUMNS = """
SELECT DISTINCT date, dynamodb_keys_id_s AS entity_id, dynamodb_new_image_status_s AS status,
       dynamodb_old_image_status_s AS old_status, dynamodb_new_image_updated_at_n AS updated_at,
       dynamodb_new_image_type_s AS type, timestamp_extracted"""

ONBOARDING_TIMELINE_BOUNDED_SQL = f"""
WITH src AS (
  {_SRC_COLUMNS}
  FROM customer_log
  WHERE date BETWEEN DATE '2021-04-01' AND DATE '2025-01-01'
    AND CAST(dynamodb_new_image_created_at_n AS DATE) < DATE '2025-01-01'
    AND NOT {_DELETION}),
{_WINNERS},
bounds AS (SELECT entity_id, min(day) AS lo, max(day) AS hi FROM winners GROUP BY 1),
spine AS (
  SELECT entity_id, CAST(d AS DATE) AS day FROM bounds,
         unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
         AS t(d))
SELECT s.entity_id, s.day AS status_date,
       last_value(w.status IGNORE NULLS) OVER (PARTITION BY s.entity_id ORDER BY s.day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status
FROM spine s LEFT JOIN winners w ON w.entity_id = s.entity_id AND w.day = s.day
ORDER BY 1, 2"""

ONBOARDING_TIMELINE_CALENDAR_SQL = f"""
WITH rows AS (SELECT * FROM customer_log WHERE date <= DATE '2025-01-01'),
latest AS ({_LATEST_ROWS.format(src='rows')}),
excluded AS (
  SELECT dynamodb_keys_id_s AS entity_id FROM latest
  WHERE rn = 1 AND is_deletion AND last_date <= date
  UNION
  SELECT dynamodb_keys_id_s FROM rows
  WHERE CAST(dynamodb_new_image_created_at_n AS DATE) = DATE '2025-01-01'),
live AS (
  SELECT DISTINCT dynamodb_keys_id_s AS entity_id FROM rows
  WHERE dynamodb_keys_id_s NOT IN (SELECT entity_id FROM excluded WHERE entity_id IS NOT NULL)),
src AS ({_SRC_COLUMNS} FROM rows WHERE NOT {_DELETION}),
{_WINNERS},
firsts AS (
  SELECT w.entity_id, w.status FROM winners w
  JOIN (SELECT entity_id, max(day) AS day FROM winners WHERE day < DATE '2024-01-01'
        GROUP BY 1) m ON m.entity_id = w.entity_id AND m.day = w.day),
cal AS (
  SELECT entity_id, CAST(d AS DATE) AS day FROM live,
         unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY))
         AS t(d))
SELECT c.entity_id, c.day AS status_date,
       coalesce(last_value(w.status IGNORE NULLS) OVER (PARTITION BY c.entity_id ORDER BY c.day
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), f.status) AS status
FROM cal c LEFT JOIN winners w ON w.entity_id = c.entity_id AND w.day = c.day
LEFT JOIN firsts f ON f.entity_id = c.entity_id"""

STATUS_COUNTS_SQL = f"""
WITH t AS ({ONBOARDING_TIMELINE_CALENDAR_SQL}),
d AS (SELECT coalesce(status, 'UNKNOWN') AS status FROM t
      WHERE status_date = DATE '2025-01-01')
SELECT status, count(*) AS entities FROM d GROUP BY 1
UNION ALL
SELECT 'ALL', count(*) FROM d"""
