"""Reading a partitioned lake folder by partition-name prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_partition_prefix(spark: SparkSession, table_path: str, prefix: str,
                          schema: StructType | None = None) -> DataFrame:
    """Read the partitions whose folder name starts with ``prefix`` (so
    'date=2024' is a year and 'date=2024-03' a month).  Only ``.parquet``
    files are read; partition columns come from ``basePath``."""
    root = table_path.rstrip("/")
    reader = spark.read.option("basePath", root).option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root}/{prefix}*")
