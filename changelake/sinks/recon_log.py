"""The append-only reconciliation log: a CSV table with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def ensure_log_table(spark: SparkSession, database: str, table: str, schema: StructType,
                     location: str) -> str:
    """Create the log database and table if missing; returns the table name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/_db'")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv "
              f"OPTIONS (header 'true', timestampFormat \"{TIMESTAMP_FORMAT}\") "
              f"LOCATION '{location}/{table}'")
    return name


def append_log(spark: SparkSession, rows: DataFrame, database: str, table: str,
               location: str) -> None:
    """Append result rows; write errors propagate to the caller."""
    name = ensure_log_table(spark, database, table, rows.schema, location)
    rows.select(*[f.name for f in rows.schema.fields]).write.insertInto(name)


def read_log(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")
