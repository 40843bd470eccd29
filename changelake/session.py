"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Run time used by the reports when no other is given: every clock read in
#: the library is an explicit ``as_of`` argument so results are repeatable.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def lake_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job of the library depends on.

    * all day and time arithmetic is UTC;
    * JSON objects with repeated keys keep the last value, as common JSON
      readers do, instead of being rejected;
    * partition overwrites replace only the partitions being written;
    * small shuffles still use all cores: a write of many days costs time per
      file, however few bytes it has, and would otherwise run in one task.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage.  Only a local
    session without it gets a fresh folder of its own, kept for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root and not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for lake writes")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="changelake-"))
    elif not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither recompute it nor depend on the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/changelake/{name}/{uuid.uuid4().hex}"


def lake_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of a lake table or group of tables under the shared
    checkpoint root; later runs find what earlier ones wrote."""
    return f"{checkpoint_root(spark)}/changelake/lake/{name}"
