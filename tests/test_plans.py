"""Plan shape of the table reports: pruned scans, aggregates before joins, no Python."""

from __future__ import annotations

import re

import pytest

from adtally import queries


def _plan(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["published_count", "ad_revenue", "site_avg_impressions", "total_revenue", "site_revenue"])
def test_no_python_in_table_reports(spark, small_tables, capsys, name):
    plan = _plan(getattr(queries, name)(spark, small_tables), capsys)
    assert not re.search(r"EvalPython|MapInArrow|MapInPandas|PythonUDF", plan)


def test_scans_read_only_needed_columns(spark, small_tables, capsys):
    plan = _plan(queries.ad_revenue(spark, small_tables), capsys)
    assert "ReadSchema: struct<adId:string,impressions:bigint>" in plan
    assert "ReadSchema: struct<adId:string,adPrice:double>" in plan
    plan = _plan(queries.published_count(spark, small_tables), capsys)
    assert "ReadSchema: struct<publishedDate:string>" in plan


def test_aggregates_run_before_the_join(spark, small_tables, capsys):
    plan = _plan(queries.ad_revenue(spark, small_tables), capsys, "simple")
    # one hash exchange per input, after its partial aggregate; the full outer join
    # reuses that partitioning; one range exchange for the final order
    assert plan.count("Exchange hashpartitioning(adId") == 2
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Exchange") == 3
    partial = [m.start() for m in re.finditer(r"HashAggregate", plan)]
    assert len(partial) >= 4


def test_distinct_ad_sketches_merge_in_two_levels(spark, small_tables, capsys):
    plan = _plan(queries.approx_published_distinct_ads(spark, small_tables), capsys, "simple")
    assert "hll_sketch_agg" in plan and "hll_union_agg" in plan
    assert plan.count("Exchange") == 2


def test_pairs_meet_prices_with_keys_and_two_sums_only(spark, small_tables):
    node = queries.site_revenue_change(spark, small_tables)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    assert node.left().output().size() == 4


def test_weekly_report_reads_each_date_once(spark, small_tables):
    plan = queries.site_revenue_change(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(publishedDate") == 1
