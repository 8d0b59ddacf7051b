"""Price levels against all possible divisions, stored sketches against exact counts, and
rules between columns by hand.
All rows are made up for the tests."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.lines import line_table, with_header
from tradelens.operators.dependencies import column_dependencies
from tradelens.operators.price_levels import MEDIAN_STEP, unit_value_breaks
from tradelens.plans.code_arrivals import SKETCHES, add_code_sketches, distinct_codes_by_arrival

RECORDS = "comm_code string, unit string, flow string, year int, trade_usd double, quantity double"


def smoothed(x: list[float]) -> list[float]:
    inner = [sorted(x[i - 1 : i + 2])[1] for i in range(1, len(x) - 1)]
    return [inner[0], *inner, inner[-1]]


def cheapest_division(raw: list[float], x: list[float]) -> tuple[int, ...]:
    """First positions of the levels, found by trying every division."""
    n = len(x)
    steps = sorted(abs(b - a) for a, b in zip(raw, raw[1:]))
    middle = (steps[(n - 2) // 2] + steps[(n - 1) // 2]) / 2
    price = max(2 * math.log(n) * (middle / MEDIAN_STEP) ** 2, math.log(1.1) ** 2)

    def cost(starts):
        total = 0.0
        for a, b in zip(starts, [*starts[1:], n]):
            if b - a < 2:
                return math.inf
            mean = sum(x[a:b]) / (b - a)
            total += price + sum((v - mean) ** 2 for v in x[a:b])
        return total

    return min(((0, *rest) for k in range(n // 2) for rest in combinations(range(1, n), k)), key=cost)


def test_breaks_equal_the_best_of_all_divisions(spark):
    rng = random.Random(5)
    series, rows = {}, []
    for code in range(40):
        n = rng.randint(2, 10)
        levels = [rng.choice([0.0, 0.4, 1.5]) for _ in range(4)]
        x = [levels[i * 4 // n] + rng.gauss(0, rng.choice([0.01, 0.1])) for i in range(n)]
        years = sorted(rng.sample(range(2000, 2017), n))
        series[f"{code}"] = (years, x)
        # Each year's value comes in two records.
        rows += [(f"{code}", None, "Export", y, math.exp(v) * q, q) for y, v in zip(years, x) for q in (1.0, 3.0)]
    got = {}
    for r in unit_value_breaks(spark.createDataFrame(rows, RECORDS)).collect():
        got.setdefault(r["comm_code"], {})[r["year"]] = r
    n_breaks = 0
    for code, (years, x) in series.items():
        starts = (0,)
        if len(x) >= 4:
            raw, x = x, smoothed(x)
            starts = cheapest_division(raw, x)
        found = got.get(code, {})
        assert sorted(found) == [years[s] for s in starts[1:]], code
        ends = [*starts[1:], len(x)]
        for i, s in enumerate(starts[1:], 1):
            r = found[years[s]]
            assert r["last_year_before"] == years[s - 1] and r["n_levels"] == len(starts)
            assert r["level_after"] == pytest.approx(math.exp(sum(x[s : ends[i]]) / (ends[i] - s)))
            assert r["change"] == pytest.approx(r["level_after"] / r["level_before"] - 1)
            n_breaks += 1
    assert n_breaks > 10


def test_odd_values_make_no_break(spark):
    inf, nan = float("inf"), float("nan")
    steady = [("a", "kg", "Export", y, 5.0, 1.0) for y in range(2000, 2008)]
    odd = [("a", "kg", "Export", y, v, 1.0) for y, v in ((2010, inf), (2011, nan), (2012, None), (2013, 0.0), (None, 900.0))]
    last_year = [("c", "kg", "Export", y, 50.0 if y == 2008 else 5.0, 1.0) for y in range(2000, 2009)]
    one_year = [("b", "kg", "Export", y, 50.0 if y == 2004 else 5.0, 1.0) for y in range(2000, 2009)]
    assert unit_value_breaks(spark.createDataFrame(steady + odd + one_year + last_year, RECORDS)).collect() == []
    assert unit_value_breaks(spark.createDataFrame([], RECORDS)).collect() == []


def codes_file(first: int, last: int) -> list[str]:
    return with_header([f"X;2016;{c:06d};d;Export;1;1;u;1;c" for c in range(first, last)] + ["X;2016;TOTAL;d;Export;1;1;u;1;c", ""])


def test_sketches_merge_across_runs(spark, scratch_dir):
    files = {"a": codes_file(0, 3000), "b": codes_file(2000, 5000), "c": codes_file(0, 10)}
    lines = line_table(spark, files, hours_apart=24)
    assert add_code_sketches(spark, lines.where("file_name = 'a'"), scratch_dir, "r1") == 1
    # A run that stopped before it recorded its files.
    spark.read.parquet(f"{scratch_dir}/{SKETCHES}/run_id=r1").withColumn("arrived_on", F.lit("2019-01-01").cast("date")).write.parquet(
        f"{scratch_dir}/{SKETCHES}/run_id=r1-stopped"
    )
    assert add_code_sketches(spark, lines, scratch_dir, "r2") == 2
    assert add_code_sketches(spark, lines, scratch_dir, "r3") == 0
    got = [tuple(r)[1:] for r in distinct_codes_by_arrival(spark, scratch_dir).orderBy("arrived_on").collect()]
    exact = [(3000, 3000), (3000, 5000), (10, 5000)]
    assert len(got) == 3
    for found, expected in zip(got, exact):
        assert found == pytest.approx(expected, rel=0.04)


def test_rules_between_columns_by_hand(spark):
    rows = [("1", "a", "k")] * 3 + [("2", "a", "k"), ("3", "b", "k"), ("3", None, "k"), (None, "b", "k"), (None, "b", "k")]
    table = spark.createDataFrame(rows, "code string, name string, constant string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in column_dependencies(table, ("code", "name", "constant")).collect()}
    assert len(got) == 6
    # Code 3 has two names.  Guessing "a" misses 4 of 8 names, guessing by code misses 1.
    assert got["code", "name"] == (8, 4, 1, 1, 0.75)
    assert got["name", "code"] == (8, 3, 2, 2, 0.6)
    assert got["code", "constant"] == (8, 4, 0, 0, None)
    assert column_dependencies(table.limit(0), ("code", "name")).collect() == []
