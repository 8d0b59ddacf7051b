"""Hand-worked and brute-force checks of price indices, fitness scores, mirror statistics,
code repair and strict loads.  All rows are made up for the tests."""

import pytest

from tests.lines import line_table, with_header
from tradelens.operators.analytics import export_price_index
from tradelens.operators.code_repair import with_repaired_codes
from tradelens.operators.complexity import fitness_and_complexity
from tradelens.operators.mirror import mirror_trade_comparison
from tradelens.plans.loads import load_whole_files, read_whole_files

EXPORTS = "country string, comm_code string, unit string, year int, flow string, trade_usd double, quantity double"
AREAS = "country string, is_aggregate boolean"


def exports(spark, rows):
    return spark.createDataFrame([(c, p, "kg", y, "Export", v, q) for c, p, y, v, q in rows], EXPORTS)


def test_price_index_by_hand(spark):
    rows = [("A", "1", 2000, 10.0, 10.0), ("A", "1", 2001, 40.0, 20.0), ("A", "2", 2000, 30.0, 10.0), ("A", "2", 2001, 30.0, 10.0)]
    rows += [("A", "3", 2001, 5.0, 5.0), (None, "1", 2000, 2.0, 1.0), (None, "1", 2001, 1.0, 1.0), ("A", "1", 2003, 9.0, 1.0)]
    got = {r["country"]: r for r in export_price_index(exports(spark, rows)).collect()}
    assert set(got) == {"A", None}
    # Prices go from 1 to 2 and stay at 3; quantities from (10, 10) to (20, 10).
    assert got["A"]["n_goods"] == 2
    assert got["A"]["laspeyres"] == pytest.approx(50 / 40)
    assert got["A"]["paasche"] == pytest.approx(70 / 50)
    assert got["A"]["fisher"] == pytest.approx((50 / 40 * 70 / 50) ** 0.5)
    assert got[None]["fisher"] == pytest.approx(0.5)


def brute_force_scores(sums, rounds=20):
    total = sum(sums.values())
    of_c, of_p = {}, {}
    for (c, p), x in sums.items():
        of_c[c], of_p[p] = of_c.get(c, 0) + x, of_p.get(p, 0) + x
    links = [(c, p) for (c, p), x in sums.items() if x * total >= of_c[c] * of_p[p]]
    f, q = {c: 1.0 for c, _ in links}, {p: 1.0 for _, p in links}
    for _ in range(rounds):
        f2 = {c: sum(q[p] for d, p in links if d == c) for c in f}
        q2 = {p: 1 / sum(1 / f[c] for c, r in links if r == p) for p in q}
        f = {c: v * len(f2) / sum(f2.values()) for c, v in f2.items()}
        q = {p: v * len(q2) / sum(q2.values()) for p, v in q2.items()}
    return {("country", c): v for c, v in f.items()} | {("commodity", p): v for p, v in q.items()}


def test_fitness_equals_brute_force(spark):
    sums = {(f"c{i}", f"p{j}"): float((i * 7 + j * 5) % 11 + 1) for i in range(6) for j in range(8) if (i + j) % 3 or i == 0}
    rows = [(c, p, 2000, x, 1.0) for (c, p), x in sums.items()] + [("c0", "TOTAL", 2000, 1e9, 1.0), ("c0", "p0", 2000, float("inf"), 1.0)]
    got = {(r["kind"], r["name"]): r["score"] for r in fitness_and_complexity(exports(spark, rows)).collect()}
    assert got == pytest.approx(brute_force_scores(sums), rel=1e-9)


def test_fitness_of_no_exports_is_empty(spark):
    assert fitness_and_complexity(exports(spark, [])).collect() == []


def test_mirror_by_hand(spark):
    areas = spark.createDataFrame([("Brazil", False), ("Peru", False), ("Areas, nes", True)], AREAS)
    rows = [
        ("Brazil", "Peru", 2000, "1", "Export", 10.0),
        (" BRAZIL", "peru", 2000, "1", "export ", 5.0),
        ("Peru", "Brazil", 2000, "1", "Import", 12.0),
        ("Peru", "Brazil", 2001, "1", "Import", 7.0),
        ("Peru", "Areas, nes", 2000, "1", "Import", 1.0),
        ("Peru", None, 2000, "1", "Import", 1.0),
        ("Peru", "Brazil", 2000, "1", "Import", float("nan")),
    ]
    trades = spark.createDataFrame(rows, "reporter string, partner string, year int, comm_code string, flow string, trade_usd double")
    got = {tuple(r) for r in mirror_trade_comparison(trades, areas).collect()}
    assert got == {("Brazil", "Peru", "1", 2000, 15.0, 12.0, -3.0), ("Brazil", "Peru", "1", 2001, None, 7.0, None)}


def test_code_repair_by_hand(spark):
    codes = spark.createDataFrame(
        [("01", "Animals", 2, "a"), ("010121", "Horses", 6, "a"), ("020110", "Other", 6, "b"), ("020120", "other ", 6, "b")],
        "comm_code string, description string, level int, category string",
    )
    rows = [(1, "010121", "x"), (2, "10121", "x"), (3, "999999", " HORSES "), (4, None, "Horses"), (5, None, "Other"), (6, "", None), (7, "01", None)]
    records = spark.createDataFrame(rows, "record_id long, comm_code string, commodity string")
    repaired = with_repaired_codes(records, codes)
    got = {r["record_id"]: (r["repaired_code"], r["repaired_category"], r["method"]) for r in repaired.collect()}
    horses = ("010121", "a")
    assert got == {
        1: (*horses, "listed"),
        2: (*horses, "zero"),
        3: (*horses, "description"),
        4: (*horses, "description"),
        5: (None, None, "none"),
        6: (None, None, "none"),
        7: ("01", "a", "listed"),
    }
    again = with_repaired_codes(repaired.select("record_id", repaired["repaired_code"].alias("comm_code"), "commodity"), codes)
    assert {r["record_id"]: r["repaired_code"] for r in again.collect()} == {k: v[0] for k, v in got.items()}


def test_strict_load_takes_whole_files_only(spark, scratch_dir):
    good = "Peru;n/a;01;Animals;Export;{};bad;kg;;a"
    lines = line_table(
        spark,
        {
            "good": with_header([good.format("1"), good.format(" NaN "), good.format("1e999") + ";more\r", good.format("1")]),
            "blank": with_header([good.format("1"), ""]),
            "short": with_header(["Peru;2000", good.format("abc")]),
            "empty_value": with_header([good.format("1"), good.format("")]),
            "header_only": with_header([]),
        },
    )
    load_whole_files(lines, scratch_dir)
    rows = read_whole_files(spark, scratch_dir).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["trade_usd"], r["year"]) for r in rows] == [
        ("good", 2, 1.0, None),
        ("good", 3, None, None),
        ("good", 4, None, None),
        ("good", 5, 1.0, None),
    ]
    refused = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/refused_files").collect()}
    assert refused == {("blank", 3, "blank", 1), ("short", 2, "short", 2), ("empty_value", 3, "bad_number", 1)}
