"""Landing of many small days, and of routes from large inputs."""

from itertools import groupby

from pyspark.sql import functions as F

from changelake.plans.landing import table_by_table
from changelake.session import lake_session
from changelake.sinks.lake import write_table


def test_small_days_are_written_by_several_tasks(spark, tmp_path):
    # Texts that do not compress, made up for the test.
    noise = F.concat_ws("", *[F.sha2((F.col("id") * 40 + i).cast("string"), 512) for i in range(40)])
    days = lake_session(spark).range(60).select(noise.alias("text"), F.concat(F.lit("d"), "id").alias("date"))
    write_table(days, str(tmp_path / "t"), partition_by=["date"])
    files = [p.name for p in (tmp_path / "t").glob("date=*/*.parquet")]
    assert len(files) == 60
    assert len({name.split("-")[1] for name in files}) > 1


def test_records_of_one_table_lie_side_by_side(spark):
    rows = spark.range(100).coalesce(1).select((F.col("id") % 3).cast("string").alias("target_table"))
    assert len(list(groupby(r.target_table for r in table_by_table(rows).collect()))) == 3
