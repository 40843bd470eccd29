"""Bringing back the rows of overwritten file versions.

Restored rows join the current ones of their lake table and say which version
and row they come from.  A row lands only if the table does not hold it as
restored yet, so a restore can be run again at any time.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.coerce import typed_from_text
from changelake.functions.json_rows import json_columns, table_column_names, typed_json_row
from changelake.sinks.lake import read_back, read_if_exists, side_by_side, write_table

VERSION = ("bucket", "object_key", "version_id")
#: Where a restored row comes from; NULL in all other rows of a table.
ORIGIN = "restored_from"
_ORIGIN = ("struct<bucket: string, object_key: string, version_id: string, restored_key: string, "
           "row_number: bigint, record: string>")


def versions_without_rows(plan: DataFrame, contents: DataFrame) -> DataFrame:
    """Versions to restore whose contents hold no rows or are not archived."""
    return plan.select(*VERSION, "restored_key").distinct().join(contents, [*VERSION], "left_anti")


def restored_rows(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """All restored rows of the tables: ``lake_table``, origin and record."""
    found = [(t, read_if_exists(spark, f"{root}/{t}", f"{ORIGIN} {_ORIGIN}")) for t in tables]
    empty = spark.createDataFrame([], f"lake_table string, {ORIGIN} {_ORIGIN}")
    rows = [df.where(F.col(ORIGIN).isNotNull()).select(F.lit(t).alias("lake_table"), ORIGIN)
            for t, df in found if df is not None]
    return reduce(DataFrame.unionByName, rows, empty).select("lake_table", f"{ORIGIN}.*")


def restore_rows(plan: DataFrame, contents: DataFrame, root: str) -> list[str]:
    """Append the rows of the planned versions to the lake tables under ``root``.

    ``plan`` names versions with their ``restored_key``, repeats allowed;
    ``contents`` holds ``row_number`` and the row as a JSON object ``record``
    for each version.  The second folder of a file's key is its table and its
    ``date=`` folder the partition.  Columns that a table lacks are added as
    text, while values of known columns take the column's type, NULL where they
    do not fit; ``restored_from`` keeps every record as it was.  Returns the
    tables that the plan concerns.
    """
    spark = plan.sparkSession
    table = F.split("object_key", "/", -1)[1]
    versions = plan.select(*VERSION, "restored_key").distinct()
    tables = [r[0] for r in versions.select(table.alias("t")).distinct().where("t IS NOT NULL").collect()]
    place = [*VERSION, "row_number"]
    cast = partial(typed_from_text, fill_zero=False)
    rows = (contents.join(versions, [*VERSION]).withColumn("lake_table", table)
            .join(restored_rows(spark, root, tables).select(*place), place, "left_anti").persist())
    found: dict[str, list[str]] = {}
    for column in json_columns(rows, "lake_table").collect():
        found.setdefault(column.lake_table, []).append(column.column_name)

    def append(name: str) -> None:
        path = f"{root}/{name}"
        known = ({f.name: f.dataType.simpleString() for f in read_back(spark, path, merge_schema=True).schema}
                 if read_if_exists(spark, path, "date string") is not None else {})
        nested = [column for column, t in known.items() if "<" in t]
        names = table_column_names(set(found.get(name, ())) - {"date"}, taken=[ORIGIN, "date", *nested])
        types = {n: known.get(column, "string") for n, column in names.items()}
        date = F.nullif(F.regexp_extract("object_key", "/date=([^/]+)/", 1), F.lit(""))
        write_table(rows.where(F.col("lake_table") == name).select(
            *typed_json_row(types, names, cast=cast), F.struct(*VERSION, "restored_key", "row_number", "record").alias(ORIGIN),
            date.alias("date")), path, partition_by=["date"])

    try:
        filled = [r[0] for r in rows.select("lake_table").distinct().collect()]
        side_by_side(spark, [partial(append, name) for name in filled])
    finally:
        rows.unpersist()
    return tables
