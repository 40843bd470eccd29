"""Reports over the delivered change stream (``stream_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.codec import json_string
from changelake.functions.coerce import double_from_text
from changelake.functions.documents import OLD_IMAGE, distinct_leaves
from changelake.functions.names import normalize_name_col
from changelake.functions.timestamps import (dashed_to_ts, epoch_millis_text_to_ts,
                                             epoch_text_to_ts, iso_to_ts)
from changelake.operators.flatten import explode_leaves, with_named_leaves
from changelake.operators.latest import latest_by_key, sequence_order
from changelake.session import DEFAULT_AS_OF, lake_session, work_dir
from changelake.sinks.lake import read_back, write_table
from changelake.sources.stream import (attach_routes, decode_records, decoded, has_new_image,
                                       image_attribute, route_key, spread, tag_value,
                                       version_of, with_route)
from changelake.sources.tables import read_table

CUSTOMERS_ROUTE = "lake-cdc-customers"
CUSTOMER_FINANCES_ROUTE = "lake-cdc-customer-finances"
PAYEE_CONFIRMATION_ROUTE = "lake-cdc-payee-confirmation"


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(lake_session(spark), base_dir, "stream_records"))


def _new_s(attr: str):
    return tag_value(image_attribute("payload", "NewImage", attr), "S")


def _blank_null(c):
    return F.nullif(c, F.lit(""))


def _tie_breakers():
    return [F.col("arrival_ts"), *sequence_order(), F.col("shard_id"), F.col("event_id")]


def current_customer_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every customer key in the change feed.

    Per ``Keys.id`` the record with the greatest ``updatedAt`` (epoch number;
    a missing or unreadable version counts as the run time, so a deletion
    without version wins), then the latest arrival, then the greatest
    sequence number.  Deletions (no new image) are kept as tombstones.
    """
    recs = decoded(_stream(spark, base_dir)).where(F.col("route") == CUSTOMERS_ROUTE)
    version = epoch_text_to_ts(tag_value(image_attribute("payload", "NewImage", "updatedAt"), "N"))
    rows = recs.select(
        tag_value(image_attribute("payload", "Keys", "id"), "S").alias("entity_id"),
        _blank_null(_new_s("status")).alias("status"),
        json_string("payload", "$.eventName").alias("event_name"),
        version.alias("version_ts"),
        "arrival_ts", "sequence_number", "shard_id", "event_id",
        (~has_new_image()).alias("is_tombstone"))
    return latest_by_key(rows, ["entity_id"], "version_ts", DEFAULT_AS_OF,
                         keep=["status", "event_name", "version_ts", "arrival_ts", "is_tombstone"],
                         tie_breakers=_tie_breakers())


def decode_change_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream record: whether the payload decodes, and why not."""
    df = decode_records(_stream(spark, base_dir))
    ok = F.col("reason").isNull()
    return df.select(
        "event_id", "sequence_number", "reason",
        F.when(ok, json_string("payload", "$.eventID")).alias("payload_event_id"),
        F.when(ok, json_string("payload", "$.eventName")).alias("event_name"),
        F.when(ok, json_string("payload", "$.tableName")).alias("table_name"),
        F.when(ok, epoch_millis_text_to_ts(
            json_string("payload", "$.dynamodb.ApproximateCreationDateTime"))).alias("approx_created"))


def route_stream_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target lake table of every stream record, decided per record."""
    df = with_route(_stream(spark, base_dir))
    routes = read_table(spark, base_dir, "route_map").select("route", "target_table")
    return (df.join(routes, on="route", how="left")
              .select("event_id", "event_source_arn", "sequence_number", "route", "target_table"))


def rejected_records(stream: DataFrame, routes: DataFrame) -> DataFrame:
    """Stream rows that cannot be landed, with the first reason."""
    df = with_route(decode_records(stream))
    mapped = routes.select("route", F.lit(True).alias("__mapped"))
    df = df.join(mapped, on="route", how="left")
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("__mapped").isNull(), F.lit("unmapped_route")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
              .select("event_id", "event_source_arn", "sequence_number", "arrival_ts",
                      "data", "reason"))


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every record that cannot be landed to a quarantine table, with
    its reason, and return the quarantine table."""
    rejects = rejected_records(_stream(spark, base_dir), read_table(spark, base_dir, "route_map"))
    path = work_dir(spark, "quarantine")
    write_table(rejects, path, mode="append")
    return read_back(spark, path, rejects.schema)


def flatten_change_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the lake row: one row per record and leaf value."""
    recs = with_named_leaves(decoded(_stream(spark, base_dir)))
    return (explode_leaves(recs, ["event_id", "sequence_number"])
            .select("event_id", "sequence_number", F.col("name").alias("column_name"), "value"))


def stream_leaves(stream: DataFrame, routes: DataFrame | None = None) -> DataFrame:
    """What leaves occur in the usable records, per target table if routes are given."""
    recs = decoded(stream, with_document=True)
    kind = F.lit("") if routes is None else F.col("target_table")
    recs = recs if routes is None else attach_routes(recs, routes)
    return distinct_leaves(recs.withColumn("kind", kind), exclude=(OLD_IMAGE,))


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw flattened attribute path and its lake column name."""
    leaves = stream_leaves(_stream(spark, base_dir)).where("path IS NOT NULL")
    paths = leaves.select(F.col("path").alias("raw_path")).distinct()
    return paths.select("raw_path", normalize_name_col("raw_path").alias("column_name"))


def _table_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    leaves = stream_leaves(_stream(spark, base_dir), read_table(spark, base_dir, "route_map"))
    return leaves.withColumnRenamed("kind", "target_table")


def drop_duplicate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names reached by two or more raw paths within one target
    table; the path sorting first is kept, the others dropped."""
    leaves = _table_leaves(spark, base_dir).where("path IS NOT NULL")
    paths = leaves.select("target_table", F.col("path").alias("raw_path")).distinct()
    named = paths.withColumn("column_name", normalize_name_col("raw_path"))
    grouped = (named.groupBy("target_table", "column_name")
                    .agg(F.array_sort(F.collect_list("raw_path")).alias("paths"))
                    .where(F.size("paths") >= 2))
    return grouped.select("target_table", "column_name",
                          F.col("paths")[0].alias("kept_path"),
                          F.slice("paths", 2, F.size("paths")).alias("dropped_paths"))


def drop_all_null_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target table, the flat columns that are JSON null in every record
    that has them (dropped before blanks turn into NULL)."""
    leaves = _table_leaves(spark, base_dir).where("kept")
    return (leaves.groupBy("target_table", F.col("name").alias("column_name"))
                .agg(F.bool_or("filled").alias("__seen"))
                .where(~F.col("__seen")).select("target_table", "column_name"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route and creation day: records, records landed on a later day,
    and the largest delay in hours."""
    recs = decoded(_stream(spark, base_dir))
    created = epoch_millis_text_to_ts(json_string("payload", "$.dynamodb.ApproximateCreationDateTime"))
    rows = (recs.select("route", "arrival_ts", created.alias("created"))
                .where(F.col("created").isNotNull())
                .withColumn("created_day", F.to_date("created")))
    delay_h = (F.unix_micros("arrival_ts") - F.unix_micros("created")) / F.lit(3.6e9)
    return (rows.groupBy("route", "created_day")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count(F.when(F.to_date("arrival_ts") > F.col("created_day"), 1)).alias("late_records"),
                     F.greatest(F.max(delay_h), F.lit(0.0)).alias("max_delay_hours")))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids delivered more than once: deliveries, distinct stream
    positions, exact copies and the arrival span.

    Whole rows are compared through a SHA-256 digest of the payload, so slim
    rows are shuffled instead of the payload text, and copies are counted
    before the shuffle: an id delivered very often is no burden for one task.
    """
    raw = read_table(lake_session(spark), base_dir, "stream_records")
    df = raw.select("event_id", "event_source_arn", "shard_id", "sequence_number",
                    "partition_key", "arrival_ts", F.sha2("data", 256).alias("data_sha256"),
                    F.length("data").alias("data_length"))
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    pos = (whole.groupBy("event_id", "event_source_arn", "shard_id", "sequence_number")
                .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"),
                     F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last")))
    out = (pos.groupBy("event_id")
              .agg(F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_sequences"),
                   F.sum("rows").alias("__rows"), F.min("first").alias("first_arrival"),
                   F.max("last").alias("last_arrival"))
              .where(F.col("deliveries") > 1))
    return out.select("event_id", F.col("deliveries").cast("bigint"), "distinct_sequences",
                      (F.col("deliveries") - F.col("__rows")).cast("bigint").alias("exact_copies"),
                      "first_arrival", "last_arrival")


def latest_rows_all_routes(stream: DataFrame, routes: DataFrame, as_of: str) -> DataFrame:
    """Latest row per target table and item key over all routed records."""
    recs = attach_routes(decoded(stream), routes)
    rows = recs.select(
        "target_table",
        route_key("payload", F.col("key_attribute"), F.col("key_location")).alias("item_key"),
        json_string("payload", "$.eventName").alias("event_name"),
        F.when(F.col("version_attribute").isNotNull(),
               version_of("payload", F.col("version_attribute"))).alias("version"),
        "arrival_ts", "sequence_number", "shard_id", "event_id",
        (~has_new_image()).alias("is_tombstone"))
    return latest_by_key(rows, ["target_table", "item_key"], "version", as_of,
                         keep=["event_name", "version", "arrival_ts", "is_tombstone"],
                         tie_breakers=_tie_breakers())


def latest_by_key_all_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every key of every routed lake table."""
    return latest_rows_all_routes(_stream(spark, base_dir),
                                  read_table(spark, base_dir, "route_map"), DEFAULT_AS_OF)


def latest_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state per key of the customer-finances table, which has no
    version attribute: latest arrival, then greatest sequence number."""
    recs = decoded(_stream(spark, base_dir)).where(F.col("route") == CUSTOMER_FINANCES_ROUTE)
    income = tag_value(image_attribute("payload", "NewImage", "monthlyIncome"), "N")
    rows = recs.select(
        tag_value(image_attribute("payload", "Keys", "userId"), "S").alias("user_id"),
        json_string("payload", "$.eventName").alias("event_name"),
        double_from_text(income, fill_zero=False).alias("monthly_income"),
        _blank_null(_new_s("employmentStatus")).alias("employment_status"),
        "arrival_ts", "sequence_number", "shard_id", "event_id",
        (~has_new_image()).alias("is_tombstone"))
    return latest_by_key(rows, ["user_id"], None, DEFAULT_AS_OF,
                         keep=["event_name", "monthly_income", "employment_status",
                               "arrival_ts", "is_tombstone"],
                         tie_breakers=_tie_breakers())


def normalize_blank_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer text columns with '' turned into NULL, other text unchanged."""
    recs = decoded(_stream(spark, base_dir)).where(F.col("route") == CUSTOMERS_ROUTE)
    img = F.try_variant_get("payload", "$.dynamodb.NewImage", "variant")
    line2 = F.try_variant_get(img, "$.address.M.line2.S", "string")
    return recs.select("event_id", "sequence_number",
                       _blank_null(_new_s("status")).alias("status"),
                       _blank_null(_new_s("type")).alias("type"),
                       _blank_null(line2).alias("address_line2"))


def payee_updated_at(typed) -> F.Column:
    """Payee-confirmation version: N as epoch; S as ISO-8601, else
    'yyyy-MM-dd HH:mm:ss', else 'a-b-yyyy HH:mm:ss'."""
    n = tag_value(typed, "N")
    s = tag_value(typed, "S")
    return F.coalesce(epoch_text_to_ts(n), iso_to_ts(s),
                      F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")), dashed_to_ts(s))


def conform_payee_confirmation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payee-confirmation records typed by the catalog; the text version
    becomes a timestamp."""
    recs = decoded(_stream(spark, base_dir)).where(F.col("route") == PAYEE_CONFIRMATION_ROUTE)
    return recs.select("event_id", "sequence_number",
                       _blank_null(_new_s("customerId")).alias("customer_id"),
                       _blank_null(_new_s("result")).alias("result"),
                       payee_updated_at(image_attribute("payload", "NewImage", "updatedAt"))
                       .alias("updated_at"))


# Reference SQL (DuckDB, input tables as views) stating what each report
# returns; the tests compare the reports with it.
ROUTE_STREAM_RECORDS_SQL = """
SELECT s.event_id, s.event_source_arn, s.sequence_number, s.route, r.target_table
FROM (SELECT *, CASE WHEN contains(event_source_arn, '/')
                     THEN split_part(event_source_arn, '/', 2) END AS route
      FROM stream_records) s
LEFT JOIN route_map r ON r.route = s.route"""

REDELIVERY_REPORT_SQL = """
SELECT event_id, count(*) AS deliveries,
       count(DISTINCT row(event_source_arn, shard_id, sequence_number)) AS distinct_sequences,
       count(*) - count(DISTINCT row(event_id, event_source_arn, shard_id, sequence_number,
                                     partition_key, arrival_ts, data)) AS exact_copies,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM stream_records GROUP BY event_id HAVING count(*) > 1"""

# Usable records: strict base64 (line breaks allowed), valid UTF-8, one JSON
# object; with the route as the second '/' segment of the source ARN.
_DECODED_RECORDS_SQL = r"""
WITH b AS (
  SELECT *, regexp_replace(data, '[\r\n]', '', 'g') AS b64,
         CASE WHEN contains(event_source_arn, '/')
              THEN split_part(event_source_arn, '/', 2) END AS route
  FROM stream_records),
t AS (
  SELECT *, CASE WHEN length(b64) > 0 AND regexp_full_match(b64,
                   '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN TRY(decode(from_base64(b64))) END AS txt
  FROM b),
decoded AS (
  SELECT *, CAST(txt AS JSON) AS doc FROM t
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT')
"""

NORMALIZE_BLANK_STRINGS_SQL = _DECODED_RECORDS_SQL + """
SELECT event_id, sequence_number,
       nullif(json_extract_string(doc, '$.dynamodb.NewImage.status.S'), '') AS status,
       nullif(json_extract_string(doc, '$.dynamodb.NewImage.type.S'), '') AS type,
       nullif(json_extract_string(doc, '$.dynamodb.NewImage.address.M.line2.S'), '')
         AS address_line2
FROM decoded WHERE route = 'lake-cdc-customers'"""

LATEST_BY_ARRIVAL_SQL = _DECODED_RECORDS_SQL + r""",
r AS (
  SELECT json_extract_string(doc, '$.dynamodb.Keys.userId.S') AS user_id,
         json_extract_string(doc, '$.eventName') AS event_name,
         json_extract_string(doc, '$.dynamodb.NewImage.monthlyIncome.N') AS income,
         nullif(json_extract_string(doc, '$.dynamodb.NewImage.employmentStatus.S'), '')
           AS employment_status,
         arrival_ts,
         coalesce(json_type(doc, '$.dynamodb.NewImage'), 'NULL') = 'NULL' AS is_tombstone,
         row_number() OVER (PARTITION BY json_extract_string(doc, '$.dynamodb.Keys.userId.S')
           ORDER BY arrival_ts DESC, length(sequence_number) DESC, sequence_number DESC,
                    shard_id DESC, event_id DESC) AS rn
  FROM decoded WHERE route = 'lake-cdc-customer-finances')
SELECT user_id, event_name,
       CASE WHEN regexp_full_match(income, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN CAST(trim(income) AS DOUBLE) END AS monthly_income,
       employment_status, arrival_ts, is_tombstone
FROM r WHERE rn = 1"""

CURRENT_CUSTOMER_STATE_SQL = _DECODED_RECORDS_SQL + r""",
r AS (
  SELECT *, json_extract_string(doc, '$.dynamodb.NewImage.updatedAt.N') AS v_text
  FROM decoded WHERE route = 'lake-cdc-customers'),
v AS (
  SELECT *, CASE WHEN regexp_full_match(v_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 THEN CAST(trim(v_text) AS DECIMAL(38, 9)) END AS v_num
  FROM r),
ranked AS (
  SELECT *, CASE WHEN v_num IS NULL THEN NULL
                 WHEN v_num > 1e12 THEN make_timestamp(CAST(trunc(v_num * 1000) AS BIGINT))
                 ELSE make_timestamp(CAST(trunc(v_num * 1000000) AS BIGINT)) END AS version_ts
  FROM v),
best AS (
  SELECT *, row_number() OVER (
           PARTITION BY json_extract_string(doc, '$.dynamodb.Keys.id.S')
           ORDER BY coalesce(version_ts, TIMESTAMP '2025-01-01 00:00:00') DESC,
                    arrival_ts DESC, length(sequence_number) DESC, sequence_number DESC,
                    shard_id DESC, event_id DESC) AS rn
  FROM ranked)
SELECT json_extract_string(doc, '$.dynamodb.Keys.id.S') AS entity_id,
       nullif(json_extract_string(doc, '$.dynamodb.NewImage.status.S'), '') AS status,
       json_extract_string(doc, '$.eventName') AS event_name,
       version_ts, arrival_ts,
       coalesce(json_type(doc, '$.dynamodb.NewImage'), 'NULL') = 'NULL' AS is_tombstone
FROM best WHERE rn = 1"""

# Every record with its decoding outcome (``reason`` NULL when usable).
_DECODE_OUTCOME_SQL = r"""
WITH b AS (
  SELECT *, regexp_replace(data, '[\r\n]', '', 'g') AS b64,
         CASE WHEN contains(event_source_arn, '/')
              THEN split_part(event_source_arn, '/', 2) END AS route
  FROM stream_records),
c AS (
  SELECT *, length(b64) > 0 AND regexp_full_match(b64,
              '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AS b64_ok
  FROM b),
t AS (
  SELECT *, CASE WHEN b64_ok THEN TRY(decode(from_base64(b64))) END AS txt FROM c),
o AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                 THEN json_type(CAST(txt AS JSON)) = 'OBJECT' ELSE false END AS is_object
  FROM t),
outcome AS (
  SELECT *, CASE WHEN NOT b64_ok THEN 'bad_base64' WHEN txt IS NULL THEN 'bad_utf8'
                 WHEN NOT is_object THEN 'bad_json' END AS reason,
         CASE WHEN is_object THEN CAST(txt AS JSON) END AS doc
  FROM o)
"""

DECODE_CHANGE_PAYLOADS_SQL = _DECODE_OUTCOME_SQL + """
SELECT event_id, sequence_number, reason,
       json_extract_string(doc, '$.eventID') AS payload_event_id,
       json_extract_string(doc, '$.eventName') AS event_name,
       json_extract_string(doc, '$.tableName') AS table_name,
       make_timestamp(CAST(TRY_CAST(json_extract_string(doc,
         '$.dynamodb.ApproximateCreationDateTime') AS DECIMAL(38, 9)) * 1000 AS BIGINT))
         AS approx_created
FROM outcome"""

LATE_ARRIVAL_REPORT_SQL = _DECODE_OUTCOME_SQL + """,
r AS (
  SELECT route, arrival_ts,
         make_timestamp(CAST(TRY_CAST(json_extract_string(doc,
           '$.dynamodb.ApproximateCreationDateTime') AS DECIMAL(38, 9)) * 1000 AS BIGINT))
           AS created
  FROM outcome WHERE reason IS NULL)
SELECT route, CAST(created AS DATE) AS created_day, count(*) AS records,
       count(*) FILTER (WHERE CAST(arrival_ts AS DATE) > CAST(created AS DATE)) AS late_records,
       greatest(max((epoch_us(arrival_ts) - epoch_us(created)) / 3.6e9), 0.0)
         AS max_delay_hours
FROM r WHERE created IS NOT NULL
GROUP BY 1, 2"""

QUARANTINE_BAD_RECORDS_SQL = _DECODE_OUTCOME_SQL + """
SELECT o.event_id, o.event_source_arn, o.sequence_number, o.arrival_ts, o.data,
       coalesce(o.reason, CASE WHEN m.route IS NULL THEN 'unmapped_route' END) AS reason
FROM outcome o LEFT JOIN route_map m ON m.route = o.route
WHERE o.reason IS NOT NULL OR m.route IS NULL"""

LATEST_BY_KEY_ALL_ROUTES_SQL = _DECODE_OUTCOME_SQL + r""",
r AS (
  SELECT m.target_table,
         CASE WHEN m.key_location = 'keys'
              THEN json_extract_string(o.doc, '$.dynamodb.Keys."' || m.key_attribute || '".S')
              ELSE json_extract_string(o.doc, '$.dynamodb.NewImage."' || m.key_attribute || '".S')
         END AS item_key,
         json_extract_string(o.doc, '$.eventName') AS event_name,
         json_extract_string(o.doc, '$.dynamodb.NewImage."' || m.version_attribute || '".N') AS n,
         json_extract_string(o.doc, '$.dynamodb.NewImage."' || m.version_attribute || '".S') AS s,
         o.arrival_ts, o.sequence_number, o.shard_id, o.event_id,
         coalesce(json_type(o.doc, '$.dynamodb.NewImage'), 'NULL') = 'NULL' AS is_tombstone
  FROM outcome o JOIN route_map m ON m.route = o.route
  WHERE o.reason IS NULL),
v AS (
  SELECT *, CASE WHEN regexp_full_match(n, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 THEN CAST(trim(n) AS DECIMAL(38, 9)) END AS n_num
  FROM r),
w AS (
  SELECT *, coalesce(
           CASE WHEN n_num IS NULL THEN NULL
                WHEN n_num > 1e12 THEN make_timestamp(CAST(trunc(n_num * 1000) AS BIGINT))
                ELSE make_timestamp(CAST(trunc(n_num * 1000000) AS BIGINT)) END,
           CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?')
                THEN CAST(TRY_CAST(s AS TIMESTAMPTZ) AS TIMESTAMP) END) AS version
  FROM v),
best AS (
  SELECT *, row_number() OVER (PARTITION BY target_table, item_key
           ORDER BY coalesce(version, TIMESTAMP '2025-01-01 00:00:00') DESC, arrival_ts DESC,
                    length(sequence_number) DESC, sequence_number DESC, shard_id DESC,
                    event_id DESC) AS rn
  FROM w)
SELECT target_table, item_key, event_name, version, arrival_ts, is_tombstone
FROM best WHERE rn = 1"""
