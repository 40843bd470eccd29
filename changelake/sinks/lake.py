"""Parquet lake tables: append, partition overwrite and read-back."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Tables wider than this are written with smaller row groups.
WIDE_COLUMNS = 500
WIDE_ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Write Parquet, optionally partitioned.

    ``mode='overwrite'`` replaces only the partitions present in ``df``
    (dynamic partition overwrite); replacing a whole partitioned table is
    refused, since a backfill must never wipe history it does not carry.
    """
    if mode == "overwrite" and not partition_by:
        raise ValueError("whole-table overwrite is not allowed; partition the write")
    if partition_by:
        # Adaptive execution coalesces small partitions and splits skewed
        # ones, so each partition folder gets few files of a sound size.
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if len(df.columns) > WIDE_COLUMNS:
        # A Parquet writer buffers a whole row group across all columns;
        # for very wide tables keep that buffer per task small.
        writer = writer.option("parquet.block.size", WIDE_ROW_GROUP_BYTES)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None,
              merge_schema: bool = False) -> DataFrame:
    """Read a lake table; with ``schema``, columns and partition types are
    taken from it instead of inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """A lake table with the given columns, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


#: Tables written at once by one job.
TABLES_AT_ONCE = 8


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Run several writes at once, so that small tables do not wait for each
    other, and return their results in order.  All writes end before the
    first failure is raised."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        # Each thread needs its own copy of the caller's job properties.
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]
