"""Lost tasks are recomputed to the same result.

A separate local session that allows task retries runs the landing pass and the
revenue report with a stage whose first attempt of every task fails on purpose;
Spark recomputes those tasks, and the results must equal a run without failures.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import json, os, sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from pyspark.sql import functions as F
    from adtally.functions.measures import long_or_fail
    from adtally.plans import reports
    from adtally.sources.landing import csv_scan, placement_fields, typed_ads

    spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    root = sys.argv[1]

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose for the test")
        yield from batches

    def report(flaky_scan):
        fields = csv_scan(spark, root + "/siteads")
        if flaky_scan:
            fields = fields.mapInArrow(fail_first_attempt, fields.schema)
        text = placement_fields(fields).select("adId", "impressions")
        typed = text.withColumn("impressions", long_or_fail(F.col("impressions"), "impressions"))
        return reports.ad_revenue(typed_ads(csv_scan(spark, root + "/ads")), typed)

    clean = [tuple(r) for r in report(False).collect()]
    # every scan task fails once, so the landing pass is recomputed before the shuffle
    scan_retried = [tuple(r) for r in report(True).collect()]
    # every final task fails once, after the ordering shuffle
    final = report(False)
    final_retried = [tuple(r) for r in final.mapInArrow(fail_first_attempt, final.schema).collect()]
    print(json.dumps({"clean": clean, "scan": scan_retried, "final": final_retried}))
    """
)


def test_failed_tasks_are_recomputed_to_the_same_rows(scratch):
    import json

    root = f"{scratch}/landing"
    os.makedirs(f"{root}/ads")
    os.makedirs(f"{root}/siteads")
    with open(f"{root}/ads/a.csv", "w", encoding="utf-8") as handle:
        handle.write("h\n" + "".join(f"{i},ad,{i % 7}.25\n" for i in range(200)))
    for part in range(3):
        with open(f"{root}/siteads/p{part}.csv", "w", encoding="utf-8") as handle:
            handle.write("h\n" + "".join(f"{(i * 7 + part) % 250},{i % 5},2020-11-06,{i % 11}\n" for i in range(400)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT, root], capture_output=True, text=True, env=env, timeout=600, check=True
    )
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result["clean"] == result["scan"] == result["final"]
    assert len(result["clean"]) == 250
