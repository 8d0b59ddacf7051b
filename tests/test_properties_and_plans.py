"""Laws that hold for any input, and the shape of the physical plans."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.operators import aggregates, analytics, ranking
from tradelens.plans import jobs
from tradelens.sources import tables


@pytest.fixture(scope="module")
def records(spark):
    return tables.trade_records(spark, tables_dir("sf0.01"))


def as_dict(df, n_keys):
    return {tuple(r[:n_keys]): tuple(r[n_keys:]) for r in df.collect()}


def close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9)) for x, y in zip(a, b))


def test_results_do_not_depend_on_partitioning(records):
    base = as_dict(aggregates.value_stats_by_unit_year(records), 2)
    other = as_dict(aggregates.value_stats_by_unit_year(records.repartition(7, "country")), 2)
    assert base.keys() == other.keys() and all(close(base[k], other[k]) for k in base)
    winners = sorted(ranking.top_commodity_by_count(records).collect(), key=repr)
    assert winners == sorted(ranking.top_commodity_by_count(records.repartition(5)).collect(), key=repr)


def test_year_flow_counts_add_up_to_rows(records):
    assert aggregates.count_by_year_flow(records).agg(F.sum("n_transactions")).first()[0] == records.count()


def test_min_le_mean_le_max(records):
    bad = aggregates.value_stats_by_unit_year(records).where(
        (F.col("min_usd") > F.col("avg_usd") * (1 + 1e-12) + 1e-9) | (F.col("avg_usd") > F.col("max_usd") * (1 + 1e-12) + 1e-9)
    )
    assert bad.count() == 0


def test_doubling_input_doubles_counts_keeps_means(records):
    doubled = records.unionAll(records)
    counts = as_dict(aggregates.count_by_year_flow(records), 2)
    counts2 = as_dict(aggregates.count_by_year_flow(doubled), 2)
    assert {k: (v[0] * 2,) for k, v in counts.items()} == counts2
    means = as_dict(aggregates.avg_value_by_year(records), 1)
    means2 = as_dict(aggregates.avg_value_by_year(doubled), 1)
    assert all(close(means[k], means2[k]) for k in means)


def test_shares_add_to_one(records):
    sums = analytics.category_share_of_country_exports(records).groupBy("country", "year").agg(F.sum("share").alias("s"))
    assert sums.where(F.col("s").isNotNull() & (F.abs(F.col("s") - 1) > 1e-9)).count() == 0


def test_running_total_ends_at_country_total(records):
    running = analytics.running_export_value_by_country(records)
    last = running.groupBy("country").agg(F.max_by("cumulative_usd", "year").alias("c"), F.sum("export_usd").alias("t"))
    assert last.where(F.abs(F.col("c") - F.col("t")) > 1e-6 * F.abs(F.col("t")) + 1e-6).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_questions_stay_on_the_jvm(spark):
    folder = tables_dir("sf0.01")
    for name in ["count_by_year_flow", "avg_value_by_unit_year_category", "value_stats_by_unit_year",
                 "top_country_by_avg_value", "top_commodity_by_count", "run_all_reports"]:
        df = getattr(jobs, name)(spark, folder)
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    df = jobs.avg_value_by_unit_year_category(spark, tables_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(country), IsNotNull(flow), EqualTo(country,Brazil), EqualTo(flow,Export)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "record_id" not in read_schema and "commodity" not in read_schema


def test_global_argmax_uses_take_ordered(spark):
    df = jobs.top_country_by_avg_value(spark, tables_dir("sf0.01"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_per_flow_argmax_is_a_combinable_aggregate(spark):
    plan = jobs.top_commodity_by_count(spark, tables_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan
    assert plan.count("Exchange") <= 2


def test_report_refresh_scans_once_and_shuffles_once(spark):
    from tradelens.plans.reports import report_figures
    from tradelens.sources.lines import parse_lines

    figures = report_figures(parse_lines(tables.trade_lines(spark, tables_dir("sf0.01"))))
    plan = figures._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "count_for_country",
        "count_by_year_flow",
        "avg_value_by_year",
        "avg_value_by_unit_year_category",
        "value_stats_by_unit_year",
        "avg_value_by_country",
        "count_by_flow_commodity",
        "top_country_by_avg_value",
    ],
)
def test_each_question_shuffles_once(spark, name):
    plan = getattr(jobs, name)(spark, tables_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_combined_reports_equal_the_single_questions(spark, scale):
    from tests.compare import assert_same_rows
    from tradelens.plans.reports import report_figures, reports_from_figures
    from tradelens.sources.lines import parse_lines

    parsed = parse_lines(tables.trade_lines(spark, tables_dir(scale))).cache()
    combined = reports_from_figures(report_figures(parsed))
    single = {
        "Q1": aggregates.count_for_country(parsed),
        "Q2": aggregates.count_by_year_flow(parsed),
        "Q3": aggregates.avg_value_by_year(parsed),
        "Q4": aggregates.avg_value_by_unit_year_category(parsed),
        "Q5": aggregates.value_stats_by_unit_year(parsed),
        "Q6": ranking.top_country_by_avg_value(parsed),
        "Q7": ranking.top_commodity_by_count(parsed),
    }
    for label, df in single.items():
        assert_same_rows(combined[label].collect(), df.collect(), rel=1e-9)
