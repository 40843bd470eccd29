"""Backfill reports: source scans landed into lake tables."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.names import lake_name
from changelake.operators.infer import infer_types_from_values
from changelake.operators.timeline import LOG_COLUMNS
from changelake.plans import backfill as bf
from changelake.plans import landing
from changelake.queries.items import _ITEMS_SQL, UPDATED_SINCE, parse_start_day
from changelake.session import DEFAULT_AS_OF, lake_session, work_dir
from changelake.sinks.catalog import register_lake_table
from changelake.sinks.lake import read_back, write_table
from changelake.sources.tables import read_table
from changelake.streaming.ingest import catalog_by_table

log = logging.getLogger(__name__)

CUSTOMERS_SOURCE = "customers"
CUSTOMERS_TABLE = "raw_customers"
BACKFILL_COLUMNS = ["dynamodb_keys_id_s", "dynamodb_new_image_id_s",
                    "dynamodb_new_image_status_s", "dynamodb_new_image_type_s",
                    "dynamodb_new_image_created_at_n", "dynamodb_new_image_updated_at_n",
                    "event_source", "date"]


def _customer_items(spark: SparkSession, base_dir: str) -> DataFrame:
    items = read_table(lake_session(spark), base_dir, "source_items")
    return items.where(F.col("table_name") == CUSTOMERS_SOURCE)


def backfill_customers_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the customer scan to the customer lake table with catalog
    types, recording items read; returns the written rows read back."""
    specs = read_table(spark, base_dir, "column_specs")
    types = landing.catalog_types(specs, CUSTOMERS_TABLE)
    types["date"] = "date"
    path = work_dir(spark, "backfill_customers")
    audit = (Observation("items_read"), Observation("rows_written"))
    rows = bf.backfill_table(_customer_items(spark, base_dir), types, "id", path, "append",
                             DEFAULT_AS_OF, audit=audit)
    log.info("backfill of %s: %s, %s", CUSTOMERS_TABLE, audit[0].get, audit[1].get)
    return read_back(spark, path, rows.schema).select(*BACKFILL_COLUMNS)


def backfill_customers_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the customer log as the lake table, then backfill the customer
    scan in overwrite mode: only the partitions the backfill produces are
    replaced.  One row per final partition with its origin."""
    specs = read_table(spark, base_dir, "column_specs")
    types = landing.catalog_types(specs, CUSTOMERS_TABLE)
    types["date"] = "date"
    path = work_dir(spark, "customers_lake")
    log = read_table(spark, base_dir, "customer_log").select(*LOG_COLUMNS.values())
    write_table(log, path, mode="append", partition_by=["date"])
    rows = bf.backfill_table(_customer_items(spark, base_dir), types, "id", path, "overwrite",
                             DEFAULT_AS_OF)
    replaced = rows.select("date").distinct().withColumn("origin", F.lit("backfill"))
    final = spark.read.schema("date date").parquet(path).groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"))
    return (final.join(replaced, on="date", how="left")
                 .select("date", "row_count",
                         F.coalesce("origin", F.lit("existing")).alias("origin")))


def _infer(changes: DataFrame) -> dict[str, str]:
    long = changes.select(F.explode("leaves").alias("l")).select("l.name", "l.value")
    long = long.withColumn("t", F.lit(0))
    return {r[0]: r[1] for r in infer_types_from_values(long, ["t"]).select(
        "name", "inferred_type").collect()}


def backfill_auto_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every source table with types inferred from its values,
    register each as ``auto_<table>`` and report what was written."""
    items = read_table(lake_session(spark), base_dir, "source_items")
    routes = read_table(spark, base_dir, "route_map")
    keys = {r[0]: r[1] for r in routes.select("source_table", "key_attribute").collect()}
    tables = sorted(r[0] for r in items.select("table_name").distinct().collect())
    reports = []
    for table in tables:
        name = "auto_" + lake_name(spark, table.replace("-", "_"))
        path = work_dir(spark, name)
        rows = bf.backfill_table(items.where(F.col("table_name") == table), None,
                                 keys.get(table), path, "append", DEFAULT_AS_OF, infer=_infer)
        schema = StructType([f for f in rows.schema.fields if f.name != "date"]
                            + [rows.schema["date"]])
        register_lake_table(spark, name, path, schema, ["date"], {}, replace=True)
        written = spark.table(name)
        reports.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(name).alias("lake_table"),
            F.lit(len(written.columns)).alias("columns"), "rows"))
    return reduce(DataFrame.unionByName, reports)


def backfill_all_tables_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every table with the items updated after the start day, and
    list the landed rows as read back from the tables."""
    start = dt.datetime.fromisoformat(f"{parse_start_day(UPDATED_SINCE)}+00:00")
    routes = read_table(lake_session(spark), base_dir, "route_map")
    root = work_dir(spark, "backfill_since")
    schemas = bf.backfill_tables_since(read_table(spark, base_dir, "source_items"), routes,
                                       catalog_by_table(read_table(spark, base_dir, "column_specs")),
                                       root, start, DEFAULT_AS_OF)
    landed = []
    for table, key in routes.select("target_table", "key_attribute").collect():
        if table in schemas:
            landed.append(read_back(spark, f"{root}/{table}", schemas[table]).select(
                F.lit(table).alias("target_table"), F.col(f"dynamodb_keys_{lake_name(spark, key)}_s").alias("item_key"),
                F.col(bf.UPDATED_COLUMN).alias("updated"), "event_source", "date"))
    if not landed:
        return spark.createDataFrame([], "target_table string, item_key string, updated timestamp, "
                                         "event_source string, date date")
    return reduce(DataFrame.unionByName, landed)


# Reference SQL (DuckDB, input tables as views) for the backfills.
BACKFILL_ALL_TABLES_SINCE_SQL = _ITEMS_SQL + """
SELECT m.target_table, json_extract_string(i.doc, '$."' || m.key_attribute || '".S') AS item_key, i.updated,
       'aws:backfill' AS event_source, CAST(i.updated AS DATE) AS date
FROM items i JOIN route_map m ON m.source_table = i.table_name
WHERE i.updated > TIMESTAMP '2024-10-01 00:00:00'"""


def _epoch_or_iso_sql(text: str) -> str:
    num = (f"CASE WHEN regexp_full_match({text}, "
           r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
           f"THEN CAST(trim({text}) AS DECIMAL(38, 9)) END")
    return (f"coalesce(CASE WHEN {num} > 1e12 "
            f"THEN make_timestamp(CAST(trunc({num} * 1000) AS BIGINT)) "
            f"ELSE make_timestamp(CAST(trunc({num} * 1000000) AS BIGINT)) END, "
            f"CASE WHEN regexp_full_match({text}, "
            r"'\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?)?') "
            f"THEN CAST(TRY_CAST({text} AS TIMESTAMPTZ) AS TIMESTAMP) END)")


BACKFILL_CUSTOMERS_APPEND_SQL = f"""
WITH i AS (
  SELECT CASE WHEN json_valid(item) AND json_type(CAST(item AS JSON)) = 'OBJECT'
              THEN CAST(item AS JSON) END AS doc
  FROM source_items WHERE table_name = 'customers'),
t AS (
  SELECT doc, json_extract_string(doc, '$.createdAt.N') AS c_n,
         json_extract_string(doc, '$.updatedAt.N') AS u_n FROM i)
SELECT json_extract_string(doc, '$.id.S') AS dynamodb_keys_id_s,
       nullif(json_extract_string(doc, '$.id.S'), '') AS dynamodb_new_image_id_s,
       nullif(json_extract_string(doc, '$.status.S'), '') AS dynamodb_new_image_status_s,
       nullif(json_extract_string(doc, '$.type.S'), '') AS dynamodb_new_image_type_s,
       {_epoch_or_iso_sql("nullif(c_n, '')")} AS dynamodb_new_image_created_at_n,
       {_epoch_or_iso_sql("nullif(u_n, '')")} AS dynamodb_new_image_updated_at_n,
       'aws:backfill' AS event_source,
       coalesce(CAST(CASE WHEN regexp_full_match(u_n,
                  '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
                THEN make_timestamp(CAST(trunc(CAST(trim(u_n) AS DECIMAL(38, 9)) * 1000)
                                         AS BIGINT)) END AS DATE),
                DATE '2025-01-01') AS date
FROM t"""
