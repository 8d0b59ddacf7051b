"""A hand-worked eight-line file through the seven questions.

The rows are made up for the test.  They separate the stated and the coded
forms of Q5 and Q7: per-row extremes against sums, rows against quantities.
"""

import pytest

from tests.lines import line_table, with_header
from tradelens.operators import aggregates, ranking
from tradelens.sources.lines import parse_lines

GOLDEN = with_header(
    [
        "Brazil;2016;000001;Horses;Export;100;10;Number of items;1;animals",
        "Brazil;2016;000001;Horses;Export;300;30;Number of items;2;animals",
        "Brazil;2016;000002;Coffee;Export;800;500;Weight in kilograms;500;coffee",
        "Brazil;2015;000003;Wheat;Import;50;40;Weight in kilograms;40;cereals",
        "Chile;2016;000004;Grapes;Export;500;70;Weight in kilograms;70;fruit",
        "Chile;2016;000003;Wheat;Import;200;90;Weight in kilograms;90;cereals",
        "Peru;2015;000002;Coffee;Export;450;60;Weight in kilograms;60;coffee",
        "Peru;2016;000003;Wheat;Import;500;;No Quantity;;cereals",
    ]
)


@pytest.fixture(scope="module")
def trades(spark):
    return parse_lines(line_table(spark, {"golden.csv": GOLDEN})).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_q1(trades):
    assert rows(aggregates.count_for_country(trades)) == [("Brazil", 4)]


def test_q2(trades):
    assert rows(aggregates.count_by_year_flow(trades)) == [
        (2015, "Export", 1), (2015, "Import", 1), (2016, "Export", 4), (2016, "Import", 2)
    ]


def test_q3(trades):
    assert rows(aggregates.avg_value_by_year(trades)) == [(2015, 250.0), (2016, 400.0)]


def test_q4(trades):
    assert rows(aggregates.avg_value_by_unit_year_category(trades)) == [
        ("Number of items", 2016, "animals", 200.0), ("Weight in kilograms", 2016, "coffee", 800.0)
    ]


def test_q5_true_extremes(trades):
    assert rows(aggregates.value_stats_by_unit_year(trades)) == [
        ("No Quantity", 2016, 500.0, 500.0, 500.0),
        ("Number of items", 2016, 300.0, 100.0, 200.0),
        ("Weight in kilograms", 2015, 450.0, 50.0, 250.0),
        ("Weight in kilograms", 2016, 800.0, 200.0, 500.0),
    ]


def test_q5_as_coded_sums_one_split(trades):
    coded = {(r[0], r[1]): r for r in aggregates.value_stats_as_coded(trades.coalesce(1)).collect()}
    assert coded[("Number of items", 2016)][2:] == (400.0, 400.0, 200.0)


def test_q6_first_stage(trades):
    assert rows(aggregates.avg_value_by_country(trades)) == [("Brazil", 400.0), ("Chile", 500.0), ("Peru", 450.0)]


def test_q6(trades):
    assert rows(ranking.top_country_by_avg_value(trades)) == [("Chile", 500.0)]


def test_q7_first_stage(trades):
    assert rows(aggregates.count_by_flow_commodity(trades)) == [
        ("Export", "Coffee", 1), ("Export", "Grapes", 1), ("Export", "Horses", 2), ("Import", "Wheat", 2)
    ]


def test_q7_as_coded(trades):
    assert rows(ranking.top_commodity_by_count(trades)) == [("Export", "Horses", 2), ("Import", "Wheat", 2)]


def test_q7_as_stated(trades):
    assert rows(ranking.top_commodity_by_quantity(trades)) == [("Export", "Coffee", 500.0), ("Import", "Wheat", 90.0)]
