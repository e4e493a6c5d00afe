"""Landing files end to end: reading, line rules, report jobs, sink format, staged loads."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from adtally.sources import landing
from adtally.sources.sinks import csv_sink

# Landing files made up for the test, with short, blank, over-long and corrupted lines.
ADS_A = "adId,adName,adPrice\n1,ad_1,2.5\n1,ad_1,2.5\n2,ad_2,0.25\n3,ad_3,9\n10,ad_10,200\n4,ad_4,\n"
SITES_A = "siteId,siteName\n0,zeta\n1,alpha\n2,idle\n10,alpha\n3,\n"
SITEADS_A = (
    "adId,siteId,publishedDate,impressions\n"
    "1,0,2020-11-05T00:00:00+00:00,10\n"
    "1,0,2020-11-07T00:00:00+00:00,20\n"
    "1,1,2020-11-07T00:00:01+00:00,5\n"
    "2,0,2020-11-04T23:00:00-02:00,1\n"
    "10,10,20201106,24\n"
)
SITEADS_B = (
    "adId,siteId,publishedDate,impressions\n"
    "4,0,2020-311,2\n"
    "99,7,2020-11-05T00:30:00+01:00,8\n"
    "10,1,2020-11-14T00:00:00+00:00,6,extra\n"
    "1,0,2020-11-06T00:00:00+00:00,\n"
    "1,0,junk\n"
)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


@pytest.fixture
def landing_root(scratch):
    _write(f"{scratch}/ads", "a.csv", ADS_A)
    _write(f"{scratch}/sites", "a.csv", SITES_A)
    _write(f"{scratch}/siteads/arrived=2020-11-08", "a.csv", SITEADS_A)
    _write(f"{scratch}/siteads/arrived=2020-11-15", "b.csv", SITEADS_B)
    return scratch


def _output_lines(folder: str) -> list[str]:
    lines = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def _body(lines: list[str], header: str) -> list[str]:
    return [line for line in lines if line != header]


def test_line_rules(spark, scratch):
    folder = f"{scratch}/rules"
    # first line blank, then data: the blank line is line 1 and is skipped
    _write(folder, "blank_first.csv", "\n5,0,2020-11-06,1\n")
    # no header: line 1 is data and is skipped all the same
    _write(folder, "no_header.csv", "6,0,2020-11-06,1\n7,0,2020-11-06,2\n\n,,,\na,b,,\n,0,x\n")
    got = sorted(tuple(r[0]) for r in landing.csv_scan(spark, folder).collect())
    assert got == sorted([("5", "0", "2020-11-06", "1"), ("7", "0", "2020-11-06", "2"), ("",), (), ("a", "b"), ("", "0", "x")])


def test_first_line_dropped_once_per_file_even_when_files_are_split(spark, scratch):
    folder = f"{scratch}/split"
    body = "".join(f"{i},{i % 7},2020-11-06,{i}\n" for i in range(3000))
    _write(folder, "big_a.csv", "header\n" + body)
    _write(folder, "big_b.csv", "0,0,2020-11-06,999\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = landing.read_landing_folder(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        lines = df.select("line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(lines) == 6000
    assert sorted(r[0] for r in lines) == sorted(body.splitlines() * 2)


def test_typed_placements_fail_on_bad_values(spark, scratch):
    folder = f"{scratch}/bad"
    _write(folder, "a.csv", "h\n1,0,2020-11-06, 24\n")
    with pytest.raises(PySparkException, match="impressions"):
        landing.load_placement_files(spark, folder).collect()
    _write(f"{scratch}/bad_date", "a.csv", "h\n1,0,2020-02-30,24\n")
    with pytest.raises(PySparkException, match="unparseable"):
        landing.load_placement_files(spark, f"{scratch}/bad_date").collect()


def test_csv_sink_format(spark, scratch):
    out = f"{scratch}/sink"
    _write(out, "old.txt", "left over\n")
    rows = [("a,b", "1.0"), ('say "hi"', "2.5"), (" spaced ", None), ("", "0.0")]
    csv_sink(spark.createDataFrame(rows, "k string, v string"), out, single_file=True)
    assert not os.path.exists(f"{out}/old.txt")
    assert _output_lines(out) == ["k,v", '"a,b",1.0', '"say ""hi""",2.5', " spaced ,", ",0.0"]


def test_split_fields_matches_java_split(spark):
    cases = {"a,b,,": ["a", "b"], ",0,x": ["", "0", "x"], "": [""], ",,,": [], "a": ["a"], "a,,b": ["a", "", "b"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = dict(df.select("line", landing.split_fields(F.col("line"))).collect())
    assert got == cases


def test_arrow_split_matches_column_split(spark, scratch):
    folder = f"{scratch}/splits"
    lines = ["h", "a,b,,", ",0,x", "", ",,,", "a", "a,,b", " , ,", "é,ü,", "1,0,2020-11-06,24,extra,,"]
    _write(folder, "a.csv", "\n".join(lines) + "\n")
    by_arrow = [r[0] for r in landing.read_landing_fields(spark, folder).select("fields").collect()]
    by_column = [r[0] for r in landing.read_landing_folder(spark, folder).select(landing.split_fields(F.col("line"))).collect()]
    assert by_arrow == by_column
    assert by_arrow[:4] == [["a", "b"], ["", "0", "x"], [""], []]


def test_command_line_jobs(spark, landing_root, scratch):
    from adtally.__main__ import main

    out = f"{scratch}/cli-r2"
    assert main(["ad-revenue", "--ads", f"{landing_root}/ads", "--placements", f"{landing_root}/siteads", "--output", out]) == 0
    assert _body(_output_lines(out), "adId,revenue") == ["1,87.5", "10,6000.0", "2,0.3", "3,0.0", "4,0.0", "99,0.0"]
    out = f"{scratch}/cli-r1"
    assert main(["published-count", "--placements", f"{landing_root}/siteads", "--output", out]) == 0
    assert _body(_output_lines(out), "totalPublishedAds,dateIni,dateEnd") == ["5,2020-11-05,2020-11-07"]
