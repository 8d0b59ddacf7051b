"""Awkward delivered lines.  All rows are made up for the test."""

from tests.lines import line_table, with_header
from tradelens.operators import aggregates, ranking
from tradelens.sources.lines import bad_line_summary, drop_header_lines, parse_lines, read_line_sets


def parsed(spark, lines, name="f.csv"):
    return parse_lines(line_table(spark, {name: lines}))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_empty_and_header_only_files_give_no_rows(spark):
    empty = parsed(spark, with_header([]))
    assert empty.count() == 0
    assert aggregates.count_for_country(empty).count() == 0
    assert ranking.top_country_by_avg_value(empty).count() == 0
    assert ranking.top_commodity_by_count(empty).count() == 0


def test_country_variants_do_not_match(spark):
    t = parsed(spark, ["brazil;2016;1;A;Export;1;1;u;1;c", '"Brazil";2016;1;A;Export;1;1;u;1;c',
                       " Brazil;2016;1;A;Export;1;1;u;1;c", "Brazil;2016;1;A;Export;1;1;u;1;c"])
    assert rows(aggregates.count_for_country(t)) == [("Brazil", 1)]


def test_mid_file_header_dropped_and_carriage_return_removed(spark):
    lines = with_header(["A;2016;1;X;Export;5;1;u;1;c\r", "country_or_area;year\r", "B;2016;1;X;Export;7;1;u;1;c"])
    t = parsed(spark, lines)
    assert rows(t.select("country", "category")) == [("A", "c"), ("B", "c")]
    kept = drop_header_lines(line_table(spark, {"f": lines}))
    assert [r["line_no"] for r in kept.orderBy("line_no").collect()] == [2, 4]


def test_lower_case_or_padded_header_is_data(spark):
    kept = drop_header_lines(line_table(spark, {"f": [" country_or_area;x", "Country_or_area;x"]}))
    assert kept.count() == 2


def test_eleventh_field_ignored_and_short_line_nulls(spark):
    t = parsed(spark, ["A;2016;1;X;Export;5;1;u;1;c;extra", "B;2016"])
    got = {r["country"]: r for r in t.collect()}
    assert got["A"]["category"] == "c"
    assert got["B"]["year"] == 2016 and got["B"]["flow"] is None and got["B"]["trade_usd"] is None


def test_negative_values_true_extremes(spark):
    t = parsed(spark, ["A;2016;1;X;Export;-5;1;u;1;c", "A;2016;1;X;Export;-2;1;u;1;c"])
    assert rows(aggregates.value_stats_by_unit_year(t)) == [("u", 2016, -2.0, -5.0, -3.5)]


def test_flow_without_quantities_only_in_count_winner(spark):
    t = parsed(spark, ["A;2016;1;X;Export;5;1;u;;c", "A;2016;1;X;Import;5;1;u;3;c"])
    assert {r["flow"] for r in ranking.top_commodity_by_count(t).collect()} == {"Export", "Import"}
    assert {r["flow"] for r in ranking.top_commodity_by_quantity(t).collect()} == {"Import"}


def test_ties_go_to_smaller_name(spark):
    t = parsed(spark, ["Zed;2016;1;Bb;Export;10;1;u;1;c", "Ann;2016;1;Aa;Export;10;1;u;1;c"])
    assert rows(ranking.top_country_by_avg_value(t)) == [("Ann", 10.0)]
    assert rows(ranking.top_commodity_by_count(t)) == [("Export", "Aa", 1)]


def test_null_commodity_loses_ties(spark):
    t = parsed(spark, ["A;2016;1", "A;2016;1;Zz;"])
    got = {r["flow"]: r for r in ranking.top_commodity_by_count(t).collect()}
    assert got[None]["commodity"] is None
    assert got[""]["commodity"] == "Zz"


def test_all_means_negative_still_true_maximum(spark):
    t = parsed(spark, ["A;2016;1;X;Export;-5;1;u;1;c", "B;2016;1;X;Export;-2;1;u;1;c"])
    assert rows(ranking.top_country_by_avg_value(t)) == [("B", -2.0)]


def test_colliding_hash_names_stay_apart(spark):
    t = parsed(spark, ["A;2016;1;Aa;Export;1;1;u;1;c", "A;2016;1;BB;Export;1;1;u;1;c"])
    assert aggregates.count_by_flow_commodity(t).count() == 2


def test_same_set_twice_doubles_counts_keeps_means(spark, scratch_dir):
    lines = line_table(spark, {"f": ["A;2016;1;X;Export;5;1;u;1;c", "A;2016;1;X;Export;7;1;u;1;c"]})
    path = f"{scratch_dir}/set"
    lines.write.parquet(path)
    both = read_line_sets(spark, {"A": path, "B": path})
    assert both.count() == 4
    assert rows(aggregates.avg_value_by_year(both)) == [(2016, 6.0)]


def test_quoted_semicolon_shifts_fields(spark):
    t = parsed(spark, ['A;2016;1;"x;y";Export;5;1;u;1;c'])
    r = t.collect()[0]
    assert r["commodity"] == '"x' and r["flow"] == 'y"' and r["trade_usd"] is None


def test_bad_numbers_are_null_and_counted_as_rejects(spark):
    lines = ["A;2016;1;X;Export;abc;1;u;1;c", "A;n/a;1;X;Export;NaN;1;u;1;c", "A;2016;1;X;Export;1.2345E+07;1;u;1;c",
             "A;2016;1;X;Export; 12 ;1;u;1;c", "   ", "A;2016;1;X"]
    t = parsed(spark, lines)
    values = sorted((r["trade_usd"] for r in t.collect()), key=lambda v: (v is None, v))
    assert values[:2] == [12.0, 12345000.0] and values[2:] == [None] * 4
    null_years = aggregates.count_by_year_flow(t).where("year IS NULL")
    assert set(rows(null_years)) == {(None, None, 1), (None, "Export", 1)}
    summary = {(r["reason"]): (r["n_lines"], r["first_line_no"]) for r in bad_line_summary(line_table(spark, {"f": lines})).collect()}
    assert summary == {"bad_number": (2, 1), "blank": (1, 5), "short": (1, 6)}


def test_empty_category_and_flow_are_keys(spark):
    t = parsed(spark, ["Brazil;2016;1;X;Export;5;1;u;1;", "A;2016;1;X;;5;1;u;1;c"])
    assert rows(aggregates.avg_value_by_unit_year_category(t)) == [("u", 2016, "", 5.0)]
    assert ("2016", "") in {(str(r["year"]), r["flow"]) for r in aggregates.count_by_year_flow(t).collect()}


def test_country_with_colon_kept_whole(spark):
    t = parsed(spark, ["A:B;2016;1;X;Export;9;1;u;1;c", "C;2016;1;X;Export;1;1;u;1;c"])
    assert rows(ranking.top_country_by_avg_value(t)) == [("A:B", 9.0)]


def test_strict_reading_fails_only_queries_that_touch_bad_values(spark, scratch_dir):
    import pytest
    from pyspark.errors import PySparkException

    from tradelens.sources.lines import read_trades

    path = f"{scratch_dir}/strict.csv"
    with open(path, "w") as fh:
        fh.write("A;2016;1;X;Export;abc;1;u;1;c\nA;2016;1;X;Export;5;1;u;1;c\n")
    strict = read_trades(spark, [path], strict=True)
    assert rows(aggregates.count_by_year_flow(strict)) == [(2016, "Export", 2)]
    with pytest.raises(PySparkException):
        aggregates.avg_value_by_year(strict).collect()
    assert rows(aggregates.avg_value_by_year(read_trades(spark, [path]))) == [(2016, 5.0)]
