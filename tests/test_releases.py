"""Tables change in one step: readers see the old release or the new one, never a part."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.sources.releases import ReleaseConflict, current_release, publish, read_released, unused_paths


def _numbers(df):
    return sorted(row[0] for row in df.collect())


def test_a_job_that_stops_leaves_all_old_tables(spark, scratch):
    root = f"{scratch}/tables"
    publish(spark, root, {"a": spark.range(3), "b": spark.range(5)})
    broken = spark.range(10).select(F.when(F.col("id") == 9, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    # The first table is written whole before the second one fails.
    with pytest.raises(PySparkException, match="stop"):
        publish(spark, root, {"a": spark.range(100), "b": broken})
    assert _numbers(read_released(spark, root, "a")) == [0, 1, 2]
    assert _numbers(read_released(spark, root, "b")) == [0, 1, 2, 3, 4]
    assert unused_paths(spark, root) == []


def test_a_stop_while_the_release_is_named_changes_nothing(spark, scratch):
    root = f"{scratch}/tables"
    publish(spark, root, {"a": spark.range(3)})
    with open(f"{root}/releases/{2:012d}.json", "w") as half_written:
        half_written.write('{"tables": {"a": ["{')
    assert _numbers(read_released(spark, root, "a")) == [0, 1, 2]
    assert publish(spark, root, {"a": spark.range(4)}, base=current_release(spark, root)).number == 3
    assert _numbers(read_released(spark, root, "a")) == [0, 1, 2, 3]


def test_an_opened_release_stays_readable(spark, scratch):
    root = f"{scratch}/tables/"
    publish(spark, root, {"a": spark.range(3)})
    opened = read_released(spark, root, "a")
    for size in (10, 20, 30):
        publish(spark, root, {"a": spark.range(size)})
    assert _numbers(opened) == [0, 1, 2]
    unused = unused_paths(spark, root, keep=1)
    assert len(unused) == 6 and all(os.path.exists(path) for path in unused)
    assert read_released(spark, root, "a").count() == 30


def test_tables_that_build_on_a_release(spark, scratch):
    root = f"{scratch}/tables"
    first = publish(spark, root, {"a": spark.range(2), "b": spark.range(2)}, notes={"day": "2020-11-06"})
    publish(spark, root, {"b": spark.range(7)}, added={"a": spark.range(5, 7), "c": spark.range(1)}, base=first)
    now = current_release(spark, root)
    assert [_numbers(now.read(spark, name)) for name in "abc"] == [[0, 1, 5, 6], [*range(7)], [0]]
    with pytest.raises(ReleaseConflict):
        publish(spark, root, {"a": spark.range(99)}, base=first)
    assert current_release(spark, root) == now
    assert len(os.listdir(f"{root}/data")) == 2  # what the refused job wrote is gone
    with pytest.raises(KeyError):
        read_released(spark, root, "d")


def test_empty_and_divided_tables(spark, scratch):
    rows = spark.createDataFrame([("2020-11-06", 1), ("2020-11-07", 2)], "day string, n int").withColumn("day", F.col("day").cast("date"))
    publish(spark, scratch, {"rows": rows, "none": rows.where("n > 5")}, divided_by={"rows": "day", "none": "day"})
    found = read_released(spark, scratch, "rows")
    assert dict(found.dtypes) == {"day": "date", "n": "int"}
    one_day = found.where("day = DATE '2020-11-07'")
    assert [row.n for row in one_day.collect()] == [2]
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
    assert read_released(spark, scratch, "none").count() == 0
