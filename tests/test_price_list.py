from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from adtally.plans.price_list import merge_price_list_job
from adtally.schemas import ADS_DDL
from adtally.sources.releases import current_release, publish


def _list_prices(scratch, *lines):
    os.makedirs(f"{scratch}/list", exist_ok=True)
    with open(f"{scratch}/list/a.csv", "w") as file:
        file.write("".join(f"{line}\n" for line in ["adId,adName,adPrice", *lines]))


def test_merge(spark, scratch):
    root = f"{scratch}/ads"
    ads = [("1", "one", 2.0), ("1", "uno", 2.5), ("2", None, None), ("3", "three", 1.0), ("4", "four", 4.0), ("5", "five", None)]
    publish(spark, root, {"ads": spark.createDataFrame(ads, ADS_DDL), "other": spark.range(1)})
    _list_prices(scratch, "1,new name,2.5", "1,,1", "2,two,7", "4,four,5", "6,six,0.5", "06,six,6", "3,three", "7,seven,")
    release = merge_price_list_job(spark, root, f"{scratch}/list")
    assert sorted(tuple(r) for r in release.read(spark, "price_changes").collect()) == [
        ("06", None, 6.0, "new"),
        ("1", 2.5, 2.5, "same"),
        ("2", None, 7.0, "changed"),
        ("3", 1.0, 1.0, "unlisted"),
        ("4", 4.0, 5.0, "changed"),
        ("5", None, None, "unlisted"),
        ("6", None, 0.5, "new"),
    ]
    merged = [
        ("06", "six", 6.0),
        ("1", "uno", 2.5),
        ("2", "two", 7.0),
        ("3", "three", 1.0),
        ("4", "four", 5.0),
        ("5", "five", None),
        ("6", "six", 0.5),
    ]
    assert sorted(tuple(r) for r in release.read(spark, "ads").collect()) == merged
    assert release.read(spark, "other").count() == 1

    again = merge_price_list_job(spark, root, f"{scratch}/list")
    assert {r.change for r in again.read(spark, "price_changes").collect()} == {"same", "unlisted"}
    assert sorted(tuple(r) for r in again.read(spark, "ads").collect()) == merged

    _list_prices(scratch, "1,one,9", "2,two,free")
    with pytest.raises(PySparkException, match="free"):
        merge_price_list_job(spark, root, f"{scratch}/list")
    assert current_release(spark, root) == again
