"""Reconciliation of lake tables against source scans.

Counts on both sides are distributed aggregates that end in one row per
table; nothing but those rows reaches the driver.  A table passes when
``lake >= floor(source * threshold)``: the check is one-sided, so a lake
surplus (replays, keys deleted at the source) passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.sources import items as it

RESULT_COLUMNS = ["table_name", "count_source", "count_lake", "threshold", "difference",
                  "passed", "error", "as_of"]


def check_count_tolerance(count_source: Column, count_lake: Column, threshold: Column) -> Column:
    """True when the lake holds at least floor(source * threshold) keys;
    NULL when no threshold is configured."""
    floor = F.floor(count_source.cast("double") * threshold)
    return F.when(threshold.isNotNull(), count_lake >= floor)


def source_keys(items: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct key values per target table: the top-level S value of the
    route's key attribute in items of its source table."""
    r = routes.select(F.col("source_table").alias("table_name"), "target_table", "key_attribute")
    joined = it.parse_items(items).join(r, on="table_name")
    return (joined.select("target_table", it.s_value(F.col("key_attribute")).alias("item_key"))
                  .where(F.col("item_key").isNotNull()).distinct())


def count_keys(keys: DataFrame, by: str = "target_table", key: str = "item_key",
               null_counts: bool = True) -> DataFrame:
    """Distinct keys per table; a NULL key is one more group if counted."""
    agg = keys.groupBy(by).agg(F.countDistinct(key).alias("n"),
                               F.max(F.col(key).isNull().cast("int")).alias("has_null"))
    n = F.col("n") + (F.col("has_null") if null_counts else F.lit(0))
    return agg.select(by, n.cast("bigint").alias("n"))


def route_errors(routes: DataFrame) -> Column:
    """A message for a route whose configuration cannot be reconciled."""
    return (F.when(F.col("key_attribute").isNull() | (F.trim("key_attribute") == ""),
                   F.lit("route has no key attribute"))
             .when(~F.col("key_location").isin("keys", "new_image"),
                   F.concat(F.lit("unknown key location: "), F.col("key_location"))))


def reconcile_counts(routes: DataFrame, source_counts: DataFrame, lake_counts: DataFrame,
                     as_of: str) -> DataFrame:
    """One result row per reconciled route: both counts, the threshold,
    the difference, the verdict, or an error message with NULL counts."""
    base = routes.select("target_table", "threshold", route_errors(routes).alias("error"))
    src = source_counts.withColumnRenamed("n", "src")
    lake = lake_counts.withColumnRenamed("n", "lake")
    j = base.join(src, on="target_table", how="left").join(lake, on="target_table", how="left")
    ok = F.col("error").isNull()
    cs = F.when(ok, F.coalesce("src", F.lit(0))).cast("bigint")
    cl = F.when(ok, F.coalesce("lake", F.lit(0))).cast("bigint")
    return j.select(F.col("target_table").alias("table_name"), cs.alias("count_source"),
                    cl.alias("count_lake"), "threshold",
                    (cl - cs).alias("difference"),
                    check_count_tolerance(cs, cl, F.col("threshold")).alias("passed"),
                    "error", F.lit(as_of).cast("timestamp").alias("as_of"))
