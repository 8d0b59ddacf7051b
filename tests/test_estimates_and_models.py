"""Estimates, samples, trimmed means and models checked against brute force
over the stored tables, or by their laws."""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.operators import aggregates, approx, models, robust
from tradelens.sources import tables


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def records(spark, folder):
    return tables.trade_records(spark, folder)


def _values(folder: str):
    path = os.path.join(folder, "trade_records.parquet")
    return duckdb.sql(
        f"SELECT unit, year, trade_usd FROM read_parquet('{path}') WHERE trade_usd IS NOT NULL AND NOT isnan(trade_usd)"
    ).df()


def _key(k):
    unit, year = k
    return (None if pd.isna(unit) else unit, None if pd.isna(year) else int(year))


def test_approx_distinct_within_five_percent(records):
    est = {r["country"]: r["n_codes_est"] for r in approx.approx_distinct_commodities_by_country(records).collect()}
    exact = {
        r["country"]: r["n"]
        for r in records.where("comm_code IS NOT NULL").groupBy("country").agg(F.countDistinct("comm_code").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_quantiles_within_rank_tolerance(records, folder):
    df = _values(folder)
    got = approx.approx_value_quantiles_by_unit_year(records).collect()
    groups = {_key(k): np.sort(g.trade_usd.values) for k, g in df.groupby(["unit", "year"], dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r["unit"], r["year"])]
        n = len(v)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")):
            target = math.ceil(q * n)
            lo = np.searchsorted(v, r[col], side="left") + 1
            hi = np.searchsorted(v, r[col], side="right")
            assert min(abs(p - target) for p in range(lo, hi + 1)) <= 0.01 * n + 1


def test_frequent_codes_thresholds(records):
    got = {(r["year"], r["comm_code"]): r["n_rows_est"] for r in approx.frequent_commodities_by_year(records).collect()}
    rows = records.where("year IS NOT NULL")
    n = {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}
    true = {(r["year"], r["comm_code"]): r["count"] for r in rows.where("comm_code IS NOT NULL").groupBy("year", "comm_code").count().collect()}
    for key, c in true.items():
        if c >= 0.01 * n[key[0]]:
            assert key in got
        if c < 0.009 * n[key[0]]:
            assert key not in got
    assert all(abs(got[k] - true[k]) <= 0.001 * n[k[0]] for k in got)


def test_stratified_sample_counts_membership_and_determinism(records):
    sample = approx.stratified_sample(records, "country", 0.01, seed=3).cache()
    sizes = {r["country"]: r["count"] for r in records.groupBy("country").count().collect()}
    got = {r["country"]: r["count"] for r in sample.groupBy("country").count().collect()}
    assert got == {c: max(1, int(math.floor(0.01 * n + 0.5))) for c, n in sizes.items()}
    assert sample.exceptAll(records).count() == 0
    again = approx.stratified_sample(records, "country", 0.01, seed=3)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trimmed_mean_matches_brute_force(spark, scale):
    folder = tables_dir(scale)
    records = tables.trade_records(spark, folder)
    got = {(r["unit"], r["year"]): r for r in robust.iterative_trimmed_mean(records, ["unit", "year"], "trade_usd").collect()}
    df = _values(folder)
    assert len(got) == df.groupby(["unit", "year"], dropna=False).ngroups
    for (unit, year), g in df.groupby(["unit", "year"], dropna=False):
        v = g.trade_usd.values
        rounds = 0
        while True:
            rounds += 1
            m, s = v.mean(), v.std()
            keep = np.abs(v - m) <= 3 * s
            if keep.all():
                break
            v = v[keep]
        r = got[_key((unit, year))]
        assert r["n_kept"] == len(v) and r["n_rounds"] == rounds
        assert r["n_removed"] == len(g) - len(v)
        assert math.isclose(r["trimmed_mean"], v.mean(), rel_tol=1e-9)


def test_value_stats_as_coded_mean_is_exact(records):
    coded = {(r["unit"], r["year"]): r for r in aggregates.value_stats_as_coded(records).collect()}
    exact = {(r["unit"], r["year"]): r for r in aggregates.value_stats_by_unit_year(records).collect()}
    assert coded.keys() == exact.keys()
    for k, r in exact.items():
        if r["avg_usd"] is not None:
            assert math.isclose(coded[k]["avg_usd"], r["avg_usd"], rel_tol=1e-9)
            assert coded[k]["max_usd"] >= coded[k]["min_usd"] or coded[k]["max_usd"] == 4.9e-324


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_least_squares(spark, scale):
    from tradelens.operators.analytics import export_value_by_country_year

    records = tables.trade_records(spark, tables_dir(scale))
    yearly = export_value_by_country_year(records).toPandas()
    got = {r["country"]: r for r in models.forecast_country_exports(records).collect()}
    for country, g in yearly.groupby("country", dropna=False):
        r = got[None if pd.isna(country) else country]
        last = g.year.max()
        if len(g) >= 2:
            slope, intercept = np.polyfit(g.year.astype(float), g.export_usd, 1)
            expected = max(0.0, intercept + slope * (last + 1))
        else:
            expected = max(0.0, float(g.export_usd.iloc[0]))
        assert r["forecast_year"] == last + 1
        assert math.isclose(r["forecast_usd"], expected, rel_tol=1e-6, abs_tol=1e-3)


def test_clusters_name_every_exporting_country_once(records):
    out = models.country_export_profile_clusters(records, k=4).toPandas()
    assert out.country.is_unique
    assert set(out.cluster) <= set(range(4))
    assert ((out.top_share > 0) & (out.top_share <= 1 + 1e-9)).all()


def test_category_model_held_out_accuracy(records):
    from tradelens.operators.revisions import dedupe_records

    labelled = dedupe_records(records).where(models.has_category())
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    labels, model = models.train_category_model(train)
    scored = models.predict_categories(labels, model, test)
    accuracy = scored.select(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    baseline = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > max(0.5, 2 * baseline)


def test_distances_are_to_the_mean_profile_of_each_cluster(records):
    from tradelens.functions.values import is_positive
    from tradelens.operators.analytics import export_rows

    out = models.country_export_profile_clusters(records, k=3).toPandas().set_index("country")
    rows = export_rows(records).where(F.col("category").isNotNull() & is_positive(F.col("trade_usd")))
    shares = rows.groupBy("country", "category").agg(F.sum("trade_usd").alias("v")).toPandas()
    table = shares.pivot_table(index="country", columns="category", values="v", aggfunc="sum", fill_value=0.0)
    table = table.div(table.sum(axis=1), axis=0)
    assert set(out.index) == set(table.index)
    centres = table.groupby(out.loc[table.index, "cluster"]).mean()
    expected = ((table - centres.loc[out.loc[table.index, "cluster"]].to_numpy()) ** 2).sum(axis=1) ** 0.5
    for country, d in expected.items():
        assert math.isclose(out.loc[country, "distance"], d, rel_tol=1e-4, abs_tol=1e-6)
        assert out.loc[country, "top_category"] == table.loc[country].idxmax()


def test_ranks_and_medians_match_pandas(records):
    from tradelens.operators import distribution
    from tradelens.operators.revisions import dedupe_records

    keys = ["comm_code", "unit"]
    recs = dedupe_records(records.where("trade_usd IS NOT NULL AND NOT isnan(trade_usd)"), *keys, "trade_usd")
    groups = recs.toPandas().groupby(keys, dropna=False)["trade_usd"]
    medians = {(r[0], r[1]): r[2] for r in distribution.group_medians(recs, keys, "trade_usd").collect()}
    expected = {tuple(None if v != v else v for v in k): m for k, m in groups.median().items()}
    assert medians.keys() == expected.keys()
    assert all(math.isclose(medians[k], expected[k], rel_tol=1e-12) for k in medians)


def test_ranks_and_medians_of_a_group_in_many_parts(spark):
    from tradelens.operators import distribution

    values = [float(i * 7 % 50) for i in range(401)] + [float("inf"), -1.0, 0.0]
    rows = [(1, None, v) for v in values] + [(1, "a", 3.0)] + [(None, "b", v) for v in (2.0, 2.0, 5.0)] + [(2, "c", 9.0)] * 300
    df = spark.createDataFrame(rows, "k int, g string, v double")
    groups = {}
    for k, g, v in rows:
        groups.setdefault((k, g), []).append(v)
    expected = [(k, g, v, len(x := groups[k, g]), sum(o < v for o in x) / max(len(x) - 1, 1)) for k, g, v in rows]
    ranked = distribution.percent_rank_within(df, ["k", "g"], "v")
    got = [(r["k"], r["g"], r["v"], r["n_group"], r["pct_rank"]) for r in ranked.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert not any("v#" in line for line in ranked._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)
    medians = {(r["k"], r["g"]): r["median"] for r in distribution.group_medians(df, ["k", "g"], "v").collect()}
    assert medians == {key: float(np.median(x)) for key, x in groups.items()}
    none = df.limit(0)
    assert distribution.percent_rank_within(none, ["k", "g"], "v").isEmpty() and distribution.group_medians(none, ["k", "g"], "v").isEmpty()


def test_anomalies_find_each_median_once(records):
    from tradelens.operators.robust import robust_value_anomalies

    assert "Window" not in robust_value_anomalies(records)._jdf.queryExecution().optimizedPlan().toString()


def test_trimming_ends_when_all_values_are_equal(spark):
    from tradelens.operators.robust import iterative_trimmed_mean

    rows = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 1.0)] * 30 + [("b", 500.0)], "g string, v double")
    got = {r["g"]: (r["n_kept"], r["n_removed"], r["n_rounds"]) for r in iterative_trimmed_mean(rows, ["g"], "v").collect()}
    assert got == {"a": (3, 0, 1), "b": (30, 1, 2)}


def test_sample_does_not_depend_on_the_split(spark, records):
    one = approx.stratified_sample(records.repartition(3), "country", 0.02, seed=5)
    other = approx.stratified_sample(records.repartition(11, "record_id"), "country", 0.02, seed=5)
    assert one.exceptAll(other).count() == 0 and one.count() == other.count()


def test_sample_and_distinct_estimates_on_odd_rows(spark):
    odd = tables.trade_records(spark, tables_dir("odd"))
    sizes = {r["country"]: r["count"] for r in odd.groupBy("country").count().collect()}
    sample = approx.stratified_sample(odd, "country", 0.01, seed=5)
    got = {r["country"]: r["count"] for r in sample.groupBy("country").count().collect()}
    assert got == {c: max(1, int(math.floor(0.01 * n + 0.5))) for c, n in sizes.items()}
    assert sample.exceptAll(odd).count() == 0
    est = {r["country"]: r["n_codes_est"] for r in approx.approx_distinct_commodities_by_country(odd).collect()}
    exact = {
        r["country"]: r["n"]
        for r in odd.where("comm_code IS NOT NULL").groupBy("country").agg(F.countDistinct("comm_code").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_clusters_of_few_countries(spark):
    rows = [("A", "Export", "x", 1.0, "1"), ("A", "Export", "y", 3.0, "1"), ("B", "Export", "x", 2.0, "1")]
    exports = spark.createDataFrame(rows, "country string, flow string, category string, trade_usd double, comm_code string")
    got = {r["country"]: r for r in models.country_export_profile_clusters(exports).collect()}
    assert (got["A"]["top_category"], got["A"]["top_share"], got["B"]["top_share"]) == ("y", 0.75, 1.0)
    assert got["A"]["cluster"] != got["B"]["cluster"]
    (one,) = models.country_export_profile_clusters(exports.where("country = 'A'")).collect()
    assert one["distance"] == pytest.approx(0)
    assert models.country_export_profile_clusters(exports.limit(0)).count() == 0


def test_trimming_reads_the_values_a_few_times(spark, monkeypatch):
    # Made up for the test: values spread over many magnitudes, so that about thirty rounds are needed.
    rows = spark.range(20_000).select((F.col("id") % 2).alias("g"), F.exp(F.col("id") / 1000).alias("v"))
    passes = []
    monkeypatch.setattr(robust, "stored", lambda df, job, store=robust.stored: (passes.append(job), store(df, job))[1])
    got = robust.iterative_trimmed_mean(rows, ["g"], "v").collect()
    for r, v in ((r, np.exp(np.arange(r["g"], 20_000, 2) / 1000)) for r in got):
        rounds, size = 1, len(v)
        while not (keep := np.abs(v - v.mean()) <= 3 * v.std()).all():
            v, rounds = v[keep], rounds + 1
        assert (r["n_kept"], r["n_removed"], r["n_rounds"]) == (len(v), size - len(v), rounds)
        assert passes.count("slices") < rounds / 2
