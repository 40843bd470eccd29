"""Dealing out of a stream table to tasks."""

from changelake.sources.stream import spread


def test_tasks_grow_in_number_with_the_input(spark):
    tasks = lambda splits: spread(spark.range(0, 100, 1, splits)).rdd.getNumPartitions()
    assert tasks(3) == 3 * tasks(1) > spark.sparkContext.defaultParallelism
