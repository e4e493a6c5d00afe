"""Streams and incremental merges end as the batch reports do, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtally.plans import incremental, reports
from adtally.schemas import ADS_DDL, PLACEMENTS_DDL, SITES_DDL
from adtally.sources import landing
from adtally.sources.releases import current_release
from adtally.streaming import placements as placement_stream
from adtally.streaming import reports as stream_reports

# Placements made up for the test, including null keys, dates and impressions.
PLACEMENT_ROWS = [
    ("1", "0", "2020-11-05T00:00:00+00:00", 10),
    ("1", "0", "2020-11-07T00:00:00+00:00", 20),
    ("1", "1", "2020-11-07T00:00:01+00:00", 5),
    ("2", "0", "2020-11-04T23:00:00-02:00", 1),
    ("10", "10", "20201106", 24),
    ("4", "0", "2020-311", 2),
    ("99", "7", "2020-11-05T00:30:00+01:00", None),
    (None, "7", "2020-11-06", 3),
    ("1", None, None, 4),
    ("1", "0", "2020-11-05T00:00:00+00:00", 10),
]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_placement_loader_resumes_without_loss_or_repeats(spark, scratch):
    watched, table, checkpoint = f"{scratch}/watched", f"{scratch}/table", f"{scratch}/ckpt"
    files = {
        "a.csv": "h\n1,0,2020-11-06,1\n1,0,2020-11-06,1\n",
        "b.csv": "2,0,2020-11-06T10:00:00Z,2\n3,1,2020-11-06,3\n\n",
        "c.csv": "h\n4,1,2020-311,4\n5,1,2020-11-06,\n",
        "d.csv": "h\n6,2,20201106T101530Z,6\n",
    }
    _write(f"{watched}/a.csv", files["a.csv"])
    _write(f"{watched}/b.csv", files["b.csv"])
    placement_stream.start_placement_loader(spark, watched, table, checkpoint, files_per_batch=1).awaitTermination()
    _write(f"{watched}/c.csv", files["c.csv"])
    _write(f"{watched}/d.csv", files["d.csv"])
    placement_stream.start_placement_loader(spark, watched, table, checkpoint, files_per_batch=1).awaitTermination()
    placement_stream.start_placement_loader(spark, watched, table, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).select("adId", "siteId", "impressions").collect())
    expected = sorted(tuple(r) for r in landing.load_placement_files(spark, watched).select("adId", "siteId", "impressions").collect())
    assert got == expected
    assert got == sorted([("1", "0", 1), ("1", "0", 1), ("3", "1", 3), ("4", "1", 4), ("6", "2", 6)])


def _stream_source(spark, scratch, waves):
    source = f"{scratch}/source"
    frames = []
    for wave, rows in enumerate(waves):
        part = spark.createDataFrame(rows, PLACEMENTS_DDL)
        part.coalesce(1).write.parquet(f"{scratch}/wave{wave}")
        frames.append(f"{scratch}/wave{wave}")
    return source, frames


def _land(src: str, source: str, tag: str) -> None:
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(src):
        if name.startswith("part-"):
            os.rename(os.path.join(src, name), os.path.join(source, f"{tag}-{name}"))


def test_streaming_reports_match_batch(spark, scratch):
    ads = spark.createDataFrame([("1", "a", 2.5), ("1", "a", 2.5), ("2", "b", 0.25), ("3", "c", 9.0)], ADS_DDL)
    sites = spark.createDataFrame([("0", "zeta"), ("1", "alpha"), ("2", "idle")], SITES_DDL)
    waves = [PLACEMENT_ROWS[:2], PLACEMENT_ROWS[2:4], PLACEMENT_ROWS[4:7], PLACEMENT_ROWS[7:9], PLACEMENT_ROWS[9:]]
    source, staged = _stream_source(spark, scratch, waves)
    starts = {
        "count": stream_reports.start_published_count,
        "ads": stream_reports.start_ad_impressions,
        "sites": stream_reports.start_site_stats,
    }
    states = {name: f"{scratch}/state-{name}" for name in starts}
    for wave, folder in enumerate(staged):
        _land(folder, source, f"w{wave}")
        for name, start in starts.items():
            stream = stream_reports.placement_stream(spark, source)
            # folding every second batch makes later batches build on folded totals
            start(stream, states[name], f"{scratch}/ckpt-{name}", fold_every=2).awaitTermination()
    batch = spark.createDataFrame(PLACEMENT_ROWS, PLACEMENTS_DDL)
    assert stream_reports.current_published_count(spark, states["count"]).collect() == reports.published_count(batch).collect()
    assert stream_reports.current_ad_revenue(spark, states["ads"], ads).collect() == reports.ad_revenue(ads, batch).collect()
    assert (
        stream_reports.current_site_avg_impressions(spark, states["sites"], sites).collect()
        == reports.site_avg_impressions(sites, batch).collect()
    )


def test_report_stream_stopped_midway_resumes_exactly(spark, scratch):
    import time

    ads = spark.createDataFrame([("1", "a", 2.5), ("2", "b", 0.25), ("10", "c", 200.0)], ADS_DDL)
    source, staged = _stream_source(spark, scratch, [PLACEMENT_ROWS[i : i + 2] for i in range(0, len(PLACEMENT_ROWS), 2)])
    for wave, folder in enumerate(staged):
        _land(folder, source, f"w{wave}")
    state, checkpoint = f"{scratch}/state", f"{scratch}/ckpt"
    running = stream_reports.start_ad_impressions(
        stream_reports.placement_stream(spark, source), state, checkpoint, available_now=False, fold_every=2
    )
    time.sleep(2)
    running.stop()
    stream_reports.start_ad_impressions(stream_reports.placement_stream(spark, source), state, checkpoint, fold_every=2).awaitTermination()
    batch = spark.createDataFrame(PLACEMENT_ROWS, PLACEMENTS_DDL)
    assert stream_reports.current_ad_revenue(spark, state, ads).collect() == reports.ad_revenue(ads, batch).collect()


def test_many_deliveries_are_folded(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_FOLDERS", 2)
    root, state = f"{scratch}/siteads", f"{scratch}/state"
    for i in range(5):
        _write(f"{root}/{i}.csv", f"h\n1,0,2020-11-06,{10 ** i}\n")
        assert incremental.merge_new_files(spark, root, state) == [f"{i}.csv"]
    release = current_release(spark, state)
    assert max(len(folders) for _, folders in release.tables.values()) <= 2
    assert [tuple(r) for r in release.read(spark, "totals").collect()] == [("1", 11111, 5)]
    assert incremental.withdraw_files(spark, state, F.col("file_name").isin("0.csv", "3.csv")) == 2
    assert current_release(spark, state).read(spark, "totals").first().impressions == 10110


def test_a_report_opened_before_a_fold_can_be_collected_after_it(spark, scratch):
    ads = spark.createDataFrame([("1", "a", 1.0)], ADS_DDL)
    source, staged = _stream_source(spark, scratch, [[("1", "0", "2020-11-06", 10**i)] for i in range(6)])
    opened = []
    for wave, folder in enumerate(staged):
        _land(folder, source, f"w{wave}")
        stream = stream_reports.placement_stream(spark, source)
        stream_reports.start_ad_impressions(stream, f"{scratch}/state", f"{scratch}/ckpt", fold_every=2).awaitTermination()
        opened.append(stream_reports.current_ad_revenue(spark, f"{scratch}/state", ads))
    assert [report.collect()[0].revenue for report in opened] == [1.0, 11.0, 111.0, 1111.0, 11111.0, 111111.0]
