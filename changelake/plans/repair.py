"""Repair of lake partitions whose files drifted from the catalog's types.

When one file stores a column as text and another as a timestamp, neither
schema merging nor an explicit read schema can read both.  The repair:

1. lists the Parquet files under a partition prefix;
2. reads every file's footer in a distributed pass (Arrow, footer only) and
   groups the files by physical schema;
3. reads each group with its own schema and conforms it to the catalog;
4. writes the union to a staging folder and checks row counts per partition;
5. only then replaces the partitions under the prefix (dynamic overwrite),
   leaving every other partition untouched.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from changelake.functions.coerce import typed_from_text
from changelake.session import work_dir
from changelake.sinks.lake import write_table


def file_schemas(spark: SparkSession, files: list[str]) -> DataFrame:
    """``path, physical`` (JSON list of column name and Arrow type) per file,
    read from the footers by Spark tasks."""
    def footer_schemas(batches):
        # Defined inline so that it ships to the Python workers by value.
        import json as _json

        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                filesystem, inner = pafs.FileSystem.from_uri(path)
                with filesystem.open_input_file(inner) as f:
                    schema = pq.read_schema(f)
                out.append(_json.dumps([[n, str(t)] for n, t in zip(schema.names, schema.types)]))
            yield pd.DataFrame({"path": list(pdf["path"]), "physical": out})

    paths = spark.createDataFrame([(f,) for f in files], "path string")
    n = max(1, min(len(files) // 64 + 1, spark.sparkContext.defaultParallelism * 4))
    return paths.repartition(n).mapInPandas(footer_schemas, "path string, physical string")


def conform(df: DataFrame, catalog: StructType) -> DataFrame:
    """Cast every catalog column to its declared type; text holding another
    type is parsed (values are kept, never zero-filled)."""
    cols = []
    present = {f.name: f.dataType for f in df.schema.fields}
    for f in catalog.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        elif isinstance(present[f.name], StringType):
            cols.append(typed_from_text(F.col(f.name), f.dataType.simpleString(),
                                        fill_zero=False).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def repair_partitions(spark: SparkSession, table_path: str, catalog: StructType, prefix: str,
                      partition_col: str = "date") -> dict:
    """Rewrite the partitions under ``prefix`` to the catalog's types.

    ``catalog`` lists the data columns and the partition column.  Returns a
    summary with the repaired partitions and row counts; raises if the
    staged rows do not match the source rows, before anything is replaced.
    """
    root = table_path.rstrip("/")
    listing = (spark.read.option("basePath", root).option("pathGlobFilter", "*.parquet")
               .parquet(f"{root}/{prefix}*"))
    files = sorted(listing.inputFiles())
    if not files:
        return {"partitions": 0, "rows": 0}
    groups = defaultdict(list)
    for path, physical in file_schemas(spark, files).collect():
        groups[physical].append(path)
    sources = [spark.read.option("basePath", root).parquet(*paths) for paths in groups.values()]
    union = conform(sources[0], catalog)
    for df in sources[1:]:
        union = union.unionByName(conform(df, catalog))
    staging = work_dir(spark, "repair_staging")
    write_table(union, staging, mode="append", partition_by=[partition_col])
    staged = spark.read.schema(catalog).parquet(staging)
    # Row counts per partition need only the partition column of the files.
    src_counts: dict = {}
    part_type = catalog[partition_col].dataType
    for df in sources:
        counts = df.groupBy(df[partition_col].cast(part_type)).count().collect()
        for value, n in counts:
            src_counts[value] = src_counts.get(value, 0) + n
    stg_counts = {r[0]: r[1] for r in staged.groupBy(partition_col).count().collect()}
    if src_counts != stg_counts:
        raise RuntimeError("staged row counts differ from the source; nothing replaced")
    write_table(staged, root, mode="overwrite", partition_by=[partition_col])
    return {"partitions": len(stg_counts), "rows": sum(stg_counts.values()),
            "schemas": len(groups)}


__all__ = ["conform", "file_schemas", "repair_partitions"]
