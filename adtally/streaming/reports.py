"""The three reports maintained over a stream of placements.

Each stream keeps per-key running totals in Spark's state store (a global count,
impressions per ad, placements and impressions per site) and emits, per
micro-batch, only the keys that changed (update mode). ``foreachBatch`` adds these
rows to a results table below ``state_path``, one release per batch (see
:mod:`adtally.sources.releases`). Every so many batches the table is written anew with
the latest row of each key, so a report reads few folders. A release names the batch
it ends with; a batch that is replayed after a failure or restart is passed over.

Nothing that was written changes later, so a report opened at any time can be
collected at any time. Expire what ``unused_paths`` lists.

The current report takes the latest row per key and joins the (unchanging) dimension table exactly as the
batch reports do. Late and re-sent placements count whenever they arrive, so no
watermark drops state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.aggregates import impressions_by_ad, site_impression_stats, site_name_per_key
from adtally.operators.cleaning import date_range_filter
from adtally.operators.derived import order_by_key, round_measure, with_average
from adtally.operators.joins import join_site_names
from adtally.plans.reports import ad_revenue_from_totals
from adtally.schemas import PLACEMENTS_DDL, REPORT_END, REPORT_START
from adtally.sources.releases import current_release, publish
from adtally.streaming.placements import OLDEST_FILE


def placement_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Placements (the ``siteads`` columns) from Parquet files arriving in ``folder``."""
    source = spark.readStream.schema(PLACEMENTS_DDL).option("maxFilesPerTrigger", files_per_batch)
    return source.option("maxFileAge", OLDEST_FILE).option("recursiveFileLookup", True).parquet(folder)


FOLD_EVERY = 20  # batches between two folds of the results table


def _latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the latest batch that changed it."""
    values = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.where("latest is not null").select(*keys, "latest.*")


def _batch_writer(state_path: str, keys: list[str], fold_every: int) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = current_release(spark, state_path)
        if batch_id <= before.notes.get("batch_id", -1):
            return
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        notes = {"batch_id": batch_id}
        if len(before.tables.get("totals", (None, []))[1]) < fold_every:
            publish(spark, state_path, {}, {"totals": rows}, base=before, notes=notes)
        else:
            folded = _latest_rows(before.read(spark, "totals").unionByName(rows), keys)
            publish(spark, state_path, {"totals": folded}, base=before, notes=notes)

    return write


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    Per-key state grows with the number of ads or sites; the default provider holds
    it all in executor memory. The provider in use is recorded in the checkpoint,
    so a restarted query keeps the one it started with.
    """
    current = spark.conf.get(_STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _start(
    totals: DataFrame, keys: list[str], state_path: str, checkpoint: str, available_now: bool, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    _disk_backed_state(totals.sparkSession)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(state_path, keys, fold_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_published_count(
    placements: DataFrame,
    state_path: str,
    checkpoint: str,
    start: str = REPORT_START,
    end: str = REPORT_END,
    available_now: bool = True,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Keep the count of placements published in the range (both bounds included)."""
    in_range = date_range_filter(placements.select("publishedDate"), "publishedDate", start, end)
    totals = in_range.groupBy().agg(F.count(F.lit(1)).alias("totalPublishedAds"))
    return _start(totals, [], state_path, checkpoint, available_now, fold_every)


def start_ad_impressions(
    placements: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Keep each ad's exact impression total."""
    totals = impressions_by_ad(placements.select("adId", "impressions"))
    return _start(totals, ["adId"], state_path, checkpoint, available_now, fold_every)


def start_site_stats(
    placements: DataFrame, state_path: str, checkpoint: str, available_now: bool = True, fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Keep each site's placement count and exact impression sum."""
    totals = site_impression_stats(placements.select("siteId", "impressions"))
    return _start(totals, ["siteId"], state_path, checkpoint, available_now, fold_every)


def _latest(spark: SparkSession, state_path: str, keys: list[str], ddl: str) -> DataFrame:
    release = current_release(spark, state_path)
    if not release.tables:
        return spark.createDataFrame([], ddl)
    return _latest_rows(release.read(spark, "totals"), keys).drop("batch_id")


def current_published_count(
    spark: SparkSession, state_path: str, start: str = REPORT_START, end: str = REPORT_END
) -> DataFrame:
    """The count so far with the bounds as given; no row while it is 0."""
    count = _latest(spark, state_path, [], "totalPublishedAds bigint")
    count = count.where(F.col("totalPublishedAds") > 0)
    return count.select("totalPublishedAds", F.lit(start).alias("dateIni"), F.lit(end).alias("dateEnd"))


def current_ad_revenue(spark: SparkSession, state_path: str, ads: DataFrame) -> DataFrame:
    """Revenue per ad so far: as the batch report, with totals from the stream's state."""
    totals = _latest(spark, state_path, ["adId"], "adId string, impressions bigint")
    return ad_revenue_from_totals(ads, totals)


def current_site_avg_impressions(spark: SparkSession, state_path: str, sites: DataFrame) -> DataFrame:
    """Mean impressions per site so far: as the batch report, with stats from the stream."""
    stats = _latest(
        spark, state_path, ["siteId"], "siteId string, placements bigint, impressions bigint"
    )
    joined = join_site_names(site_name_per_key(sites.select("siteId", "siteName")), stats)
    averaged = round_measure(with_average(joined), "averageImpressions")
    return order_by_key(averaged, "siteId").select("siteName", "averageImpressions")
