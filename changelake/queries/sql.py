"""Users' SQL over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.session import lake_session
from changelake.sources.tables import read_table

#: Per day: customer records delivered by the stream, changes landed in the
#: customer log and distinct customers landed -- a daily landing check.
DAILY_CUSTOMER_LANDING_SQL = """
WITH delivered AS (
  SELECT CAST(arrival_ts AS DATE) AS day, COUNT(*) AS delivered
  FROM stream_records
  WHERE split_part(event_source_arn, '/', 2) = 'lake-cdc-customers'
  GROUP BY CAST(arrival_ts AS DATE)
), landed AS (
  SELECT date AS day, COUNT(*) AS landed, COUNT(DISTINCT dynamodb_keys_id_s) AS customers
  FROM customer_log
  GROUP BY date
)
SELECT COALESCE(d.day, l.day) AS day,
       COALESCE(d.delivered, 0) AS delivered,
       COALESCE(l.landed, 0) AS landed,
       COALESCE(l.customers, 0) AS customers
FROM delivered d FULL OUTER JOIN landed l ON d.day = l.day
"""


def query_lake(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Expose ``tables`` under their names and run ``sql`` over them; the
    result stays a distributed DataFrame."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_lake_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily landing check, run as user SQL over the lake tables."""
    lake_session(spark)
    tables = {n: read_table(spark, base_dir, n) for n in ("stream_records", "customer_log")}
    return query_lake(spark, DAILY_CUSTOMER_LANDING_SQL, tables)
