"""Reports that point at what needs a look: odd counts, silent sites, who earns the money.

Placements are reduced to one row per key or day before any window. Revenues that are compared
or added up are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.timestamps import instant_or_fail, utc_day
from adtally.operators.aggregates import ad_price_per_key, exact_sum
from adtally.plans.oracle import instant_sql
from adtally.plans.rankings import _exact_revenue, _size_band, site_impression_percentiles


def inflated_placements(ads: DataFrame, placements: DataFrame, times: int = 10) -> DataFrame:
    """Placements with more than ``times`` the median impressions of their site, and what they earn."""
    medians = site_impression_percentiles(placements).select("siteId", "median_impressions")
    impressions = F.coalesce("impressions", F.lit(0).cast("long"))
    high = placements.join(medians, "siteId").where(impressions / times > F.col("median_impressions"))
    priced = high.join(ad_price_per_key(ads.select("adId", "adPrice")), "adId", "left")
    revenue = F.coalesce("adPrice", F.lit(0.0)) * impressions
    return priced.select("adId", "siteId", "publishedDate", "impressions", "median_impressions", revenue.alias("revenue"))


def site_placement_drops(placements: DataFrame) -> DataFrame:
    """Days on which a site had at most three quarters of its mean placements of the week before.

    The site needs a placement on each of those seven days, so one that falls silent is listed for its
    first silent day only. Days after the last placement of all sites are not judged.
    """
    day = utc_day(instant_or_fail(F.col("publishedDate"))).alias("day")
    known = placements.where(F.col("siteId").isNotNull() & F.col("publishedDate").isNotNull())
    days = known.groupBy("siteId", day).agg(F.count(F.lit(1)).alias("placements"))
    last = days.agg(F.max("day")).scalar()
    site = Window.partitionBy("siteId").orderBy("day")
    week = site.rowsBetween(-6, 0)
    after = F.lead(F.struct("day", "placements")).over(site)
    weeks = days.select(
        "siteId",
        F.date_add("day", 1).alias("day"),
        after.alias("after"),
        F.sum("placements").over(week).alias("in_week"),
        F.date_diff("day", F.lag("day", 6).over(site)).alias("span"),
    )
    # If the sixth row before lies six days back, the seven days are in a row.
    placed = F.when(F.col("after.day") == F.col("day"), F.col("after.placements")).otherwise(0).cast("long")
    judged = weeks.where((F.col("span") == 6) & (F.col("day") <= last)).withColumn("placements", placed)
    found = judged.where(F.col("placements") * 28 <= F.col("in_week") * 3)
    return found.select("siteId", "day", "placements", (F.col("in_week") / 7).alias("usual_placements"))


def site_revenue_change(
    ads: DataFrame, placements: DataFrame, first_week: str = "2020-11-01", second_week: str = "2020-11-08"
) -> DataFrame:
    """Each site's revenue in two weeks, and how much of the change new, gone and kept ads make.

    A week is seven whole UTC days from the one given.
    """
    day = utc_day(instant_or_fail(F.col("publishedDate")))
    whole = placements.where("siteId is not null and adId is not null and publishedDate is not null")
    # A generated column is computed once, however often the weeks refer to it.
    days = whole.select("siteId", "adId", "impressions", F.explode(F.array(day)).alias("day"))
    since = [F.date_diff("day", F.lit(start).cast("date")) for start in (first_week, second_week)]
    week = F.when(since[0].between(0, 6), 1).when(since[1].between(0, 6), 2)
    dated = days.select("siteId", "adId", "impressions", week.alias("week")).where("week is not null")
    shown = [F.when(F.col("week") == i, F.coalesce("impressions", F.lit(0).cast("long"))) for i in (1, 2)]
    sums = dated.groupBy("siteId", "adId").agg(
        *(exact_sum(x, "impressions").alias(f"n{i}") for i, x in enumerate(shown, 1)), F.bit_or("week").alias("weeks")
    )
    # A week without a placement has null impressions, so the join moves no other mark of the weeks.
    placed = [F.when(F.col("weeks").bitwiseAND(i) > 0, F.col(f"n{i}")).alias(f"n{i}") for i in (1, 2)]
    pairs = sums.select("siteId", "adId", *placed)
    priced = pairs.join(ad_price_per_key(ads.select("adId", "adPrice")), "adId", "left")
    earned = priced.select("siteId", *(_exact_revenue(F.col("adPrice"), F.col(f"n{i}")).alias(f"r{i}") for i in (1, 2)))

    def total(value: Column, where: str = "true") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(where), value)).cast("double"), F.lit(0.0))

    return earned.groupBy("siteId").agg(
        total(F.col("r1")).alias("revenue_1"),
        total(F.col("r2")).alias("revenue_2"),
        total(F.col("r2"), "r1 is null").alias("from_new_ads"),
        total(-F.col("r1"), "r2 is null").alias("from_gone_ads"),
        total(F.col("r2") - F.col("r1")).alias("from_kept_ads"),
    )


def ad_revenue_classes(ads: DataFrame, placements: DataFrame) -> DataFrame:
    """Ads that earn, largest first, in classes: A up to 80% of all revenue, B up to 95%, C the rest.

    An ad is judged by what the ads before it earn. Ads are placed within bands of nearly equal
    revenue, each in a task of its own; only the bands' totals meet in one.
    """
    sums = placements.where("adId is not null").groupBy("adId").agg(exact_sum(F.col("impressions"), "impressions").alias("n"))
    exact = _exact_revenue(F.col("adPrice"), F.col("n")).cast("decimal(30,9)").alias("revenue")
    earning = sums.join(ad_price_per_key(ads.select("adId", "adPrice")), "adId").select("adId", exact).where("revenue > 0")
    banded = earning.withColumn("band", _size_band("revenue"))
    before = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = banded.groupBy("band").agg(F.count(F.lit(1)).alias("ads"), F.sum("revenue").cast("decimal(30,9)").alias("sum"))
    zero = F.lit(0).cast("decimal(30,9)")
    bands = bands.select(
        "band",
        F.coalesce(F.sum("ads").over(before), F.lit(0)).alias("ads_above"),
        F.coalesce(F.sum("sum").over(before).cast("decimal(30,9)"), zero).alias("sum_above"),
        F.sum("sum").over(Window.partitionBy()).cast("decimal(30,9)").alias("total"),
    )
    inside = Window.partitionBy("band").orderBy(F.desc("revenue"), "adId")
    up_to = F.sum("revenue").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(30,9)")
    placed = banded.select("adId", "revenue", "band", F.row_number().over(inside).alias("place"), up_to.alias("reached")).join(bands, "band")
    reached = F.col("sum_above") + F.col("reached")
    earlier = (reached - F.col("revenue")).cast("decimal(30,9)")

    def percent(value: Column, number: int) -> Column:
        return value * F.lit(number).cast("decimal(3,0)")

    below = [percent(earlier, 100) < percent(F.col("total"), share) for share in (80, 95)]
    return placed.select(
        "adId",
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("ads_above") + F.col("place")).cast("long").alias("position"),
        (reached.cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(below[0], "A").when(below[1], "B").otherwise("C").alias("revenue_class"),
    )


_PRICES_SQL = "prices AS (SELECT adId, max(adPrice) AS p FROM ads WHERE adPrice IS NOT NULL GROUP BY adId)"

INFLATED_PLACEMENTS_SQL = f"""
WITH {_PRICES_SQL}, medians AS (SELECT siteId, quantile_disc(coalesce(impressions, 0), 0.5) AS m FROM siteads WHERE siteId IS NOT NULL GROUP BY 1)
SELECT s.adId, s.siteId, publishedDate, impressions, m AS median_impressions, coalesce(p, 0.0) * impressions AS revenue
FROM siteads s JOIN medians ON s.siteId = medians.siteId LEFT JOIN prices ON s.adId = prices.adId WHERE impressions > 10 * m
"""

SITE_PLACEMENT_DROPS_SQL = f"""
WITH days AS (SELECT siteId, CAST({instant_sql('publishedDate')} AS DATE) AS day, count(*) AS c
              FROM siteads WHERE siteId IS NOT NULL AND publishedDate IS NOT NULL GROUP BY ALL),
     judged AS (SELECT DISTINCT siteId, day + i::INT AS day FROM days, range(0, 2) r(i)),
     weeks AS (SELECT j.siteId, j.day, count(*) AS n, sum(d.c) AS s FROM judged j
               JOIN days d ON d.siteId = j.siteId AND d.day BETWEEN j.day - 7 AND j.day - 1 GROUP BY ALL)
SELECT w.siteId, w.day, coalesce(d.c, 0) AS placements, s / 7 AS usual_placements
FROM weeks w LEFT JOIN days d ON d.siteId = w.siteId AND d.day = w.day
WHERE n = 7 AND 28 * coalesce(d.c, 0) <= 3 * s AND w.day <= (SELECT max(day) FROM days)
"""

SITE_REVENUE_CHANGE_SQL = f"""
WITH {_PRICES_SQL},
     dated AS (SELECT siteId, adId, coalesce(impressions, 0) AS n, CAST({instant_sql('publishedDate')} AS DATE) AS day
               FROM siteads WHERE siteId IS NOT NULL AND adId IS NOT NULL AND publishedDate IS NOT NULL),
     pairs AS (SELECT siteId, dated.adId, coalesce(any_value(p), 0)::DECIMAL(18, 9) AS p,
                      coalesce(sum(n) FILTER (day < '2020-11-08'), 0)::DECIMAL(19, 0) AS a, count(*) FILTER (day < '2020-11-08') AS ca,
                      coalesce(sum(n) FILTER (day >= '2020-11-08'), 0)::DECIMAL(19, 0) AS b, count(*) FILTER (day >= '2020-11-08') AS cb
               FROM dated LEFT JOIN prices ON dated.adId = prices.adId WHERE day BETWEEN '2020-11-01' AND '2020-11-14' GROUP BY 1, 2)
SELECT siteId, sum(p * a)::DOUBLE AS revenue_1, sum(p * b)::DOUBLE AS revenue_2,
       coalesce(sum(p * b) FILTER (ca = 0), 0)::DOUBLE AS from_new_ads, -coalesce(sum(p * a) FILTER (cb = 0), 0)::DOUBLE + 0.0 AS from_gone_ads,
       coalesce(sum(p * b - p * a) FILTER (ca > 0 AND cb > 0), 0)::DOUBLE AS from_kept_ads
FROM pairs GROUP BY siteId
"""

AD_REVENUE_CLASSES_SQL = f"""
WITH {_PRICES_SQL},
     earned AS (SELECT siteads.adId, any_value(p)::DECIMAL(18, 9) * sum(coalesce(impressions, 0))::DECIMAL(19, 0) AS r
                FROM siteads JOIN prices ON siteads.adId = prices.adId GROUP BY 1),
     placed AS (SELECT *, row_number() OVER w AS position, sum(r) OVER (w ROWS UNBOUNDED PRECEDING) AS c, sum(r) OVER () AS t
                FROM earned WHERE r > 0 WINDOW w AS (ORDER BY r DESC, adId COLLATE "binary"))
SELECT adId, r::DOUBLE AS revenue, position, c::DOUBLE / t::DOUBLE AS cumulative_share,
       CASE WHEN (c - r)::DOUBLE / t::DOUBLE < 0.8 THEN 'A' WHEN (c - r)::DOUBLE / t::DOUBLE < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM placed
"""
