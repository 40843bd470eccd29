"""Packing of a lake table's many small files into few large ones.

Frequent landing leaves many small files in every partition.  Whole files are
packed together until a pack reaches the wanted size, each pack is written as one
file, and a partition is replaced only after the new files were found to hold
the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from changelake.session import work_dir

#: Size that compacted files are packed to.
FILE_BYTES = 128 * 1024 * 1024
#: Most tasks that write packs at once; each of them may write several.
PACK_TASKS = 10_000


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files of a table, listed without reading them: partition
    columns, ``file_path``, ``file_size`` and ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return files.drop("path", "modificationTime", "length", "content").select(
        "*", "_metadata.file_path", "_metadata.file_size",
        F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"))


def packed_files(files: DataFrame, file_bytes: int) -> DataFrame:
    """Files of the partitions worth compacting, with the ``pack`` each goes to.

    Packs are filled in the order of file names.  A partition stays as it is if
    packing would not lower its number of files, or if it is larger than one
    pack and has at most one file under half the wanted size.
    """
    folder = Window.partitionBy("folder")
    before = F.sum("file_size").over(folder.orderBy("file_path")) - F.col("file_size")
    small = F.count(F.when(F.col("file_size") < file_bytes / 2, 1)).over(folder)
    return (files.select("folder", "file_path", F.floor(before / file_bytes).alias("pack"),
                         F.count("*").over(folder).alias("files"), F.sum("file_size").over(folder).alias("bytes"),
                         small.alias("small"))
            .withColumn("packs", F.size(F.collect_set("pack").over(folder)))
            .where("packs < files").where((F.col("bytes") < file_bytes) | (F.col("small") > 1)))


def row_digests(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Number of rows and a sum over their hashes per partition; the order of
    rows does not matter, repeated rows do, and NULL differs from ''."""
    columns = [c for name in rows.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    return rows.groupBy(*partition_by).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("digest"))


def compact_partitions(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str],
                       file_bytes: int = FILE_BYTES) -> int:
    """Merge the small files of a table's partitions; returns how many
    partitions were written again.

    ``schema`` holds all columns, those of ``partition_by`` included.  Nothing
    is replaced if a partition's new files differ from its old ones in any row.
    A run that is stopped while it replaces files leaves the checked copy in the
    work folder.  Nothing else may write to the table meanwhile.
    """
    packs = packed_files(data_files(spark, path), file_bytes)
    # One row per partition reaches the driver.
    chosen = packs.groupBy("folder").agg(F.first("packs").alias("packs")).collect()
    if not chosen:
        return 0
    tasks = min(sum(c.packs for c in chosen), PACK_TASKS)
    old = spark.read.schema(schema).option("basePath", path).parquet(*[c.folder for c in chosen])
    # Packs of one partition go to different tasks, so each becomes a file.
    task = F.pmod(F.xxhash64("folder") + F.col("pack"), F.lit(tasks)).cast("int")
    rows = (old.withColumn("__file", F.col("_metadata.file_path"))
            .join(packs.select(F.col("file_path").alias("__file"), task.alias("__task")), "__file").drop("__file"))

    def write(packed: DataFrame, place: str, *dropped: str) -> None:
        (packed.repartitionById(tasks, F.col("__task")).drop(*dropped).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(place))

    staging = work_dir(spark, "compaction")
    write(rows, staging)
    staged = spark.read.schema(StructType([*schema, StructField("__task", IntegerType())])).parquet(staging)
    digests = row_digests(old, partition_by), row_digests(staged.drop("__task"), partition_by)
    if not digests[0].exceptAll(digests[1]).isEmpty() or not digests[1].exceptAll(digests[0]).isEmpty():
        raise RuntimeError(f"compacted rows in {staging} differ from those of {path}; nothing was replaced")
    write(staged, path, "__task")
    return len(chosen)
