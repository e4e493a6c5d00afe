"""Command line: run a report job or a table query.

    python -m adtally published-count --placements DIR --output DIR [--start T] [--end T]
    python -m adtally ad-revenue --ads DIR --placements DIR --output DIR
    python -m adtally site-avg-impressions --sites DIR --placements DIR --output DIR
    python -m adtally all-reports --tables DIR --output DIR [--start T] [--end T] [--ads-columns A,B,C] ...
    python -m adtally query NAME --tables DIR [--output DIR]

The jobs read folders of raw landing files and replace the output folder with a
comma-separated report. ``all-reports`` writes the three reports over Parquet tables, whose
columns may have other names. ``--no-header`` leaves the header line out of any report. ``query`` runs any function of ``adtally.queries`` over a
folder of Parquet tables and writes it as comma-separated text, or prints the first
rows without ``--output``. Under ``spark-submit`` the cluster's session is used;
otherwise a local one is started with the recommended settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adtally import queries
from adtally.plans import jobs
from adtally.schemas import ADS_LAYOUT, PLACEMENTS_LAYOUT, REPORT_END, REPORT_START, SITES_LAYOUT, TableColumns
from adtally.session import RECOMMENDED_CONF
from adtally.sources.sinks import csv_sink
from adtally.sources.tables import read_table


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("adtally").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _query_names() -> list[str]:
    return sorted(
        name
        for name, value in vars(queries).items()
        if callable(value) and getattr(value, "__module__", "") == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adtally", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    count = commands.add_parser("published-count", help="placements published in a closed range")
    count.add_argument("--placements", required=True)
    count.add_argument("--output", required=True)
    count.add_argument("--start", default=REPORT_START)
    count.add_argument("--end", default=REPORT_END)
    revenue = commands.add_parser("ad-revenue", help="price times total impressions per ad")
    revenue.add_argument("--ads", required=True)
    revenue.add_argument("--placements", required=True)
    revenue.add_argument("--output", required=True)
    average = commands.add_parser("site-avg-impressions", help="mean impressions per placement per site")
    average.add_argument("--sites", required=True)
    average.add_argument("--placements", required=True)
    average.add_argument("--output", required=True)
    every = commands.add_parser("all-reports", help="the three reports over a folder of Parquet tables")
    every.add_argument("--tables", required=True)
    every.add_argument("--output", required=True)
    every.add_argument("--start", default=REPORT_START)
    every.add_argument("--end", default=REPORT_END)
    for table, layout in (("ads", ADS_LAYOUT), ("sites", SITES_LAYOUT), ("placements", PLACEMENTS_LAYOUT)):
        every.add_argument(f"--{table}-columns", default=",".join(layout), help="names in this order, comma-separated")
    for report in (count, revenue, average, every):
        report.add_argument("--no-header", dest="header", action="store_false")
    query = commands.add_parser("query", help="a query over a folder of Parquet tables")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--tables", required=True)
    query.add_argument("--output")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "published-count":
        jobs.published_count_job(spark, args.placements, args.output, args.start, args.end, args.header)
    elif args.command == "ad-revenue":
        jobs.ad_revenue_job(spark, args.ads, args.placements, args.output, args.header)
    elif args.command == "site-avg-impressions":
        jobs.site_avg_impressions_job(spark, args.sites, args.placements, args.output, args.header)
    elif args.command == "all-reports":
        names = TableColumns(*(tuple(x.split(",")) for x in (args.ads_columns, args.sites_columns, args.placements_columns)))
        tables = (read_table(spark, args.tables, name) for name in ("ads", "sites", "siteads"))
        jobs.all_reports_job(*tables, args.output, names, args.start, args.end, args.header)
    else:
        result = getattr(queries, args.name)(spark, args.tables)
        if args.output:
            csv_sink(result, args.output)
        else:
            result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
