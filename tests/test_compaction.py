"""Compacted landing files give every report the rows of the old ones. All lines are made up."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from adtally.sources.compaction import compact_placement_files

HEADER = "adId,siteId,publishedDate,impressions"


def _land(root, day, name, *lines):
    os.makedirs(f"{root}/arrived={day}", exist_ok=True)
    with open(f"{root}/arrived={day}/{name}", "w") as file:
        file.write("".join(f"{line}\n" for line in lines))


def _lines(root, first=1):
    found = Counter()
    for path in glob.glob(f"{root}/arrived=*/*"):
        day = path.split("/")[-2]
        with open(path) as file:
            found.update((day, line) for line in file.read().split("\n")[first:-1])
    return found


@pytest.fixture
def source(scratch):
    root = f"{scratch}/in"
    for i in range(30):
        _land(root, f"2020-11-0{6 + i % 2}", f"{i}.csv", HEADER, f"{i % 4},{i % 3},2020-11-06,{i}", "", "1,0,junk", f"{i % 4},{i % 3},2020-11-06,{i}")
    _land(root, "2020-11-06", "bare.csv", "1,0,2020-11-06,999", "1,0,2020-11-06,5,extra,,", ' "1",0,2020-11-06,7')
    return root


def test_a_stopped_run_is_taken_up(spark, scratch, source, monkeypatch):
    target = f"{scratch}/out"
    write = spark.createDataFrame

    def stop_at_second_day(rows, schema):
        if rows[0][0] == "2020-11-07":
            raise KeyboardInterrupt
        return write(rows, schema)

    # The second day's lines are all written, but the day is not recorded.
    monkeypatch.setattr(spark, "createDataFrame", stop_at_second_day)
    with pytest.raises(KeyboardInterrupt):
        compact_placement_files(spark, source, target)
    monkeypatch.undo()
    assert compact_placement_files(spark, source, target) == ["2020-11-07"]
    assert _lines(target) == _lines(source)


def test_file_size_sets_the_number_of_files(spark, scratch, source):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        compact_placement_files(spark, source, f"{scratch}/out", file_bytes=400)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert 4 < len(glob.glob(f"{scratch}/out/arrived=*/part-*")) < 30
    assert _lines(f"{scratch}/out") == _lines(source)
