"""Loads that set faulty lines or files aside. All landing lines are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.plans import checked_load
from adtally.sources.releases import current_release, read_released

HEADERS = {"ads": "adId,adName,adPrice", "sites": "siteId,siteName", "siteads": "adId,siteId,publishedDate,impressions"}


@pytest.fixture
def land(scratch):
    def write(name, *lines, header=None):
        path = f"{scratch}/landing/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as file:
            file.write("".join(f"{line}\n" for line in [header or HEADERS[name.split("/")[0]], *lines]))

    write("ads/a.csv", "1,one,2.5", "1,one,3", "2,two,cheap", "3,three,1,more", "4,short")
    write("sites/a.csv", "0,alpha", "0,omega", "1,beta", "2")
    return write


def _priced(spark, scratch):
    folders = (f"{scratch}/landing/{name}" for name in ("ads", "sites", "siteads"))
    return checked_load.priced_placements_job(spark, *folders, f"{scratch}/out")


def test_priced_placements(spark, scratch, land):
    land("siteads/arrived=2020-11-06/a.csv", "1,0,2020-11-06T23:30:00-01:00,10", "2,1,20201106,4", "9,9,2020-11-06,1", "1,0,junk")
    land("siteads/arrived=2020-11-07/b.csv", "1,0,2020-02-30,10", "1,0,2020-11-07,x", "", "1,0,soon,many,,", "1,0,2020-11-07,0", header="1,0,2020-11-07,5")
    release = _priced(spark, scratch)
    placements = release.read(spark, "placements")
    rows = sorted((str(r.day), r.adId, r.siteName, r.impressions, r.adPrice, r.revenue) for r in placements.collect())
    assert rows == [
        ("2020-11-06", "2", "beta", 4, 0.0, 0.0),
        ("2020-11-06", "9", "", 1, 0.0, 0.0),
        ("2020-11-07", "1", "omega", 0, 3.0, 0.0),
        ("2020-11-07", "1", "omega", 10, 3.0, 30.0),
    ]
    one_day = placements.where("day = DATE '2020-11-06'")
    files = [row[0] for row in one_day.select(F.input_file_name()).collect()]
    assert len(files) == 2 and all("day=2020-11-06" in path for path in files)
    aside = sorted(tuple(r) for r in release.read(spark, "set_aside").select("file_name", "line_no", "reason", "line").collect())
    assert aside == [
        ("ads/a.csv", 4, "price", "2,two,cheap"),
        ("siteads/arrived=2020-11-07/b.csv", 2, "date", "1,0,2020-02-30,10"),
        ("siteads/arrived=2020-11-07/b.csv", 3, "impressions", "1,0,2020-11-07,x"),
        ("siteads/arrived=2020-11-07/b.csv", 5, "both", "1,0,soon,many,,"),
    ]


def test_line_numbers_of_files_read_in_blocks(spark, scratch, land):
    bad = {7, 500, 1999, 3000}
    lines = [f"{n},0,2020-11-06,{'bad' if n in bad else n}" for n in range(2, 3001)]  # line 1 is the header
    land("siteads/big.csv", *lines)
    land("siteads/small.csv", "1,0,2020-11-06,bad")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        release = _priced(spark, scratch)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r.file_name, r.line_no) for r in release.read(spark, "set_aside").where("file_name like 'siteads/%'").collect()}
    assert found == {("siteads/small.csv", 2), *(("siteads/big.csv", n) for n in bad)}
    assert release.read(spark, "placements").count() == 2999 - len(bad)


def test_a_failed_run_leaves_the_old_table(spark, scratch, land):
    land("siteads/a.csv", "1,0,2020-11-06,10")
    _priced(spark, scratch)
    old = current_release(spark, f"{scratch}/out")
    land("siteads/b.csv", "1,0,2020-11-06,11")
    os.rename(f"{scratch}/landing/sites", f"{scratch}/landing/moved")
    with pytest.raises(PySparkException):
        _priced(spark, scratch)
    assert current_release(spark, f"{scratch}/out") == old
    assert read_released(spark, f"{scratch}/out", "placements").count() == 1


def test_release_of_sound_files(spark, scratch, land):
    land("siteads/arrived=2020-11-06/good.csv", "1,0,2020-11-06,10", "1,0", "", "1,0,2020-11-06,10")
    land("siteads/arrived=2020-11-06/bare.csv", "1,0,2020-11-06,11", header="1,0,2020-11-06,12")
    land("siteads/arrived=2020-11-07/bad.csv", "1,0,2020-11-06,13", "1,0,2020-11-06,x")
    land("siteads/arrived=2020-11-07/both.csv", "1,0,never,14", header="adId")
    land("siteads/header.csv")
    release = checked_load.release_landing_job(spark, f"{scratch}/landing", f"{scratch}/out")
    assert sorted(tuple(r) for r in release.read(spark, "files").collect()) == [
        ("ads/a.csv", "bad_value", 4, 1),
        ("siteads/arrived=2020-11-06/bare.csv", "no_header", 1, 0),
        ("siteads/arrived=2020-11-06/good.csv", "loaded", 2, 2),
        ("siteads/arrived=2020-11-07/bad.csv", "bad_value", 2, 0),
        ("siteads/arrived=2020-11-07/both.csv", "no_header", 1, 0),
        ("siteads/header.csv", "loaded", 0, 0),
        ("sites/a.csv", "loaded", 3, 1),
    ]
    assert release.read(spark, "ads").count() == 0
    assert [r.impressions for r in release.read(spark, "siteads").collect()] == [10, 10]
    assert sorted(r.siteName for r in release.read(spark, "sites").collect()) == ["alpha", "beta", "omega"]
