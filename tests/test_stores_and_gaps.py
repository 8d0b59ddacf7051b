"""Cleaning up a store, gaps in deliveries, agreed trade values, trade blocs and samples.

All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.lines import line_table, with_header
from tradelens.operators.analytics import value_magnitude_histogram
from tradelens.operators.approx import stratified_sample
from tradelens.operators.mirror import reconciled_trade, trade_blocs
from tradelens.plans.trade_store import TradeStore
from tradelens.streaming.jobs import stream_delivery_gaps

FILES = {f"f{i}.csv": with_header([f"Brazil;2016;1;X;Export;{i + 1};1;u;1;c", "bad;line"]) for i in range(3)}


def counts(store):
    return {r["store"]: (r["n_stored"], r["n_current"]) for r in store.sizes().collect()}


def results(store):
    current = [store.trades(), store.trades("quarantined"), store.stream_counts(), *(store.report_lines(f"Q{i}") for i in range(1, 8))]
    return [sorted(map(tuple, df.collect()), key=repr) for df in current]


def test_cleanup_keeps_current_results_and_running_loads(spark):
    store, lines = TradeStore(spark), line_table(spark, FILES)
    store.remove_leftovers()

    def stop():
        raise KeyError("stopped")

    for upto in ("f0.csv", "f1.csv"):
        so_far = lines.where(F.col("file_name") <= upto)
        with pytest.raises(KeyError):
            store.load(so_far, stop)
        assert store.load(so_far) == 1
        store.refresh_reports(so_far)
        store.stream(lines.where(F.col("file_name") == upto))
    before, stored = results(store), counts(store)
    assert stored["trades"] == (4, 2) and stored["quarantine"] == (4, 2) and stored["Q1"] == (2, 1) and stored["stream_counts"] == (4, 2)
    store.remove_leftovers()
    after = counts(store)
    assert results(store) == before and all(a == b for a, b in after.values()) and after["trades"] == (2, 2)
    store.remove_leftovers()
    assert counts(store) == after and results(store) == before
    # A load that runs meanwhile keeps its rows, and no file loads twice.
    assert store.load(lines, store.remove_leftovers) == 1
    assert store.load(lines) == 0
    assert counts(store)["trades"] == (3, 3)


def hour(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=n)


def test_gaps_are_found_in_any_order_and_once(spark, scratch_dir):
    areas = spark.createDataFrame([("Brazil", False), ("Chile", False), ("World", True)], "country string, is_aggregate boolean")
    row = "{};2016;1;X;Export;1;1;u;1;c"
    # Rounds of files, each a time and the countries it holds; those of the last two come late.
    rounds = [[(0, ["Brazil", "World"]), (10, ["chile"])], [(60, []), (59, ["Brazil"])], [(23, ["Brazil"]), (84, ["World", "Nowhere"])], [(108, [])]]
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    seen = []
    for files in rounds:
        lines = [(f"{at}.csv", n + 1, text, hour(at)) for at, names in files for n, text in enumerate(with_header([row.format(c) for c in names]))]
        spark.createDataFrame(lines, "file_name string, line_no long, line string, arrived_at timestamp_ntz").coalesce(1).write.mode("append").parquet(landing)
        got = stream_delivery_gaps(spark, landing, state, areas)
        seen.append(sorted((r["country"], r["last_seen_at"], r["resumed_at"]) for r in got.collect()))
    assert seen[0] == []
    assert seen[1] == [("Brazil", hour(0), hour(59)), ("Chile", hour(10), None)]
    assert seen[2] == [("Brazil", hour(23), hour(59)), ("Brazil", hour(59), None), ("Chile", hour(10), None)]
    assert seen[3] == seen[2]
    found = spark.read.parquet(f"{state}/new_gaps").collect()
    assert Counter((r["country"], r["last_seen_at"]) for r in found) == {
        ("Brazil", hour(0)): 1, ("Chile", hour(10)): 1, ("Brazil", hour(23)): 1, ("Brazil", hour(59)): 1
    }


def test_agreed_values_by_hand(spark):
    rows = [("A", "B", "1", 2000, 10.0, 20.0), ("A", "C", "1", 2000, 10.0, 20.0), ("B", "C", "1", 2000, 10.0, 80.0)]
    rows += [("A", "B", "2", 2000, None, 6.0), ("A", "B", "3", 2000, 5.0, float("inf")), ("A", "A", "1", 2000, 1.0, 1.0), ("A", "B", "4", 2000, 0.0, None)]
    compared = spark.createDataFrame(rows, "exporter string, importer string, comm_code string, year int, export_usd double, import_usd double")
    got = {(r["exporter"], r["importer"], r["comm_code"]): (r["sides"], r["value_usd"]) for r in reconciled_trade(compared).collect()}
    # Imports are twice the exports by the median; A agrees with all, B and C each miss once by a factor of 4.
    assert got == {
        ("A", "B", "1"): ("both", 10.0), ("A", "C", "1"): ("both", 10.0), ("B", "C", "1"): ("both", 25.0),
        ("A", "B", "2"): ("import", 3.0), ("A", "B", "3"): ("export", 5.0),
    }


def test_chains_of_any_length_lead_to_their_hub(spark):
    chain = [(f"c{i:02d}", f"c{i + 1:02d}", 2000, float(i + 1)) for i in range(20)]
    trade = spark.createDataFrame([*chain, ("c20", "c00", 2000, 0.5), ("x", "z", 2001, 1.0), ("x", "y", 2001, 1.0)], "exporter string, importer string, year int, value_usd double")
    got = {(r["year"], r["country"]): (r["main_partner"], r["hub"], r["n_steps"]) for r in trade_blocs(trade.repartition(3)).collect()}
    assert all(got[2000, f"c{i:02d}"] == (f"c{i + 1:02d}", "c20", 20 - i) for i in range(20))
    assert got[2000, "c20"] == ("c00", "c20", 0) and got[2001, "x"] == ("y", "y", 1) and got[2001, "y"] == (None, "y", 0)
    assert trade_blocs(trade.limit(0)).count() == 0


def test_copies_of_a_row_are_drawn_apart(spark):
    rows = spark.createDataFrame([(i // 2, "A", float(i // 2)) for i in range(1000)], "record_id long, country string, trade_usd double")
    sample = Counter(r["record_id"] for r in stratified_sample(rows, "country", 0.2, seed=1).collect())
    assert sum(sample.values()) == 200
    assert 5 <= sum(n == 2 for n in sample.values()) <= 40  # 20 are to be expected
    many = spark.range(30_000).select(F.lit(1).alias("record_id"), F.lit(None).cast("string").alias("country"))
    assert stratified_sample(many, "country", 0.01).count() == 300


def test_infinite_values_have_no_magnitude(spark):
    rows = [(2000, "Export", v) for v in (float("inf"), float("nan"), None, 999.0, 1000.0, 0.5, -1.0)]
    got = value_magnitude_histogram(spark.createDataFrame(rows, "year int, flow string, trade_usd double"))
    assert {r["magnitude"]: r["n_rows"] for r in got.collect()} == {2: 1, 3: 1, -1: 1}
