"""Report files, delivered-format export, loads and incremental runs.

Lines are made up for the test except where the stored tables are read.
"""

import os

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.lines import line_table, with_header
from tradelens.plans import jobs, loads
from tradelens.plans.reports import run_all_reports
from tradelens.sources.lines import parse_lines, read_text_files, validate_lines
from tradelens.sources.writers import REPORT_LAYOUTS, read_report, write_report, write_semicolon_files
from tradelens.schema import FILE_HEADER, TRADE_COLUMNS

LINES = with_header(
    [
        "Brazil;2016;000001;Horses;Export;100;10;Number of items;1;animals",
        "Brazil;2016;000002;Coffee;Export;800;500;Weight in kilograms;500;",
        "Chile;2016;000004;Grapes;Export;1.0E7;70;Weight in kilograms;70;fruit",
        "Peru;2015;000003;Wheat;;500;;No Quantity;;cereals",
        "Peru;abc",
        "",
    ]
)


def test_report_layouts(spark, scratch_dir):
    t = parse_lines(line_table(spark, {"f": LINES}))
    figures = {
        "Q2": t.groupBy("year", "flow").count().withColumnRenamed("count", "n_transactions"),
    }
    write_report(figures["Q2"], f"{scratch_dir}/q2", REPORT_LAYOUTS["Q2"], ["year", "flow"])
    got = sorted(r["line"] for r in read_report(spark, f"{scratch_dir}/q2").collect())
    assert " \t2" in got  # the blank and the short line: null year and flow print as empty text
    assert "2016 Export\t3" in got and "2015 \t1" in got


def test_run_all_reports_writes_seven_folders_and_replaces(spark, scratch_dir):
    t = parse_lines(line_table(spark, {"f": LINES}))
    first = {r["report"]: r["n_lines"] for r in run_all_reports(spark, t, scratch_dir).collect()}
    second = {r["report"]: r["n_lines"] for r in run_all_reports(spark, t, scratch_dir).collect()}
    assert first == second
    assert sorted(first) == [f"Q{i}" for i in range(1, 8)]
    q5 = sorted(r["line"] for r in read_report(spark, f"{scratch_dir}/Q5").collect())
    assert "Number of items 2016 \t100.0 100.0 100.0 " in q5
    q7 = [r["line"] for r in read_report(spark, f"{scratch_dir}/Q7").collect()]
    assert "Export\t Name: Coffee  Quantity: 1 " in q7
    q6 = [r["line"] for r in read_report(spark, f"{scratch_dir}/Q6").collect()]
    assert q6 == ["Chile\t1.0E7"]


def test_semicolon_export_round_trip(spark, scratch_dir):
    records = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "trade_records.parquet"))
    write_semicolon_files(records, scratch_dir)
    files = [f for f in os.listdir(scratch_dir) if f.endswith(".csv")]
    assert files
    for f in files:
        with open(os.path.join(scratch_dir, f)) as fh:
            assert fh.readline().rstrip("\n") == FILE_HEADER
    back = parse_lines(read_text_files(spark, [scratch_dir])).select(*TRADE_COLUMNS)
    clean = records.where(
        ~F.coalesce(F.col("country").contains(";") | F.col("commodity").contains(";"), F.lit(False))
        & ~F.isnan("trade_usd")
    )
    text_cols = ["country", "comm_code", "commodity", "flow", "unit", "category"]
    expected = clean.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_cols else F.col(c) for c in TRADE_COLUMNS])
    got_clean = back.join(expected.select("commodity").distinct(), "commodity", "left_semi").select(*TRADE_COLUMNS)
    assert expected.exceptAll(got_clean).count() == 0
    assert back.count() == records.count()


def test_text_files_keep_line_numbers_and_carriage_returns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "d.csv")
    with open(path, "w", newline="") as fh:
        fh.write(FILE_HEADER + "\r\nA;2016;1;X;Export;5;1;u;1;c\r\n\r\nB;2016;1;X;Export;6;1;u;1;c\r\n")
    lines = read_text_files(spark, [path]).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    assert lines[2]["line"] == "\r"
    parsed = parse_lines(read_text_files(spark, [path])).orderBy("line_no").collect()
    assert [r["category"] for r in parsed] == ["c", None, "c"]


def test_load_is_split_exactly_between_table_and_quarantine(spark, scratch_dir):
    lines = line_table(spark, {"f": LINES})
    loads.load_lines(lines, scratch_dir)
    good = loads.read_loaded(spark, scratch_dir).count()
    bad = loads.read_quarantine(spark, scratch_dir)
    assert good == 4 and bad.count() == 2
    assert {r["reason"] for r in bad.collect()} == {"short", "blank"}


def test_incremental_load_resumes_without_loss_or_repeats(spark, scratch_dir):
    files = {f"f{i}.csv": with_header([f"C{i};2016;1;X;Export;{i};1;u;1;c", f"C{i};2016;1;X;Export;{i};1;u;1;c"]) for i in range(4)}
    lines = line_table(spark, files)
    first = lines.where(F.col("file_name").isin("f0.csv", "f1.csv"))
    assert loads.load_new_files(spark, first, scratch_dir, jobs.run_id()) == 2
    # A run that stopped after writing rows but before recording its files.
    crashed = loads._judged(validate_lines(lines.where(F.col("file_name") == "f2.csv")))
    crashed.withColumn("run_id", F.lit("r0-crashed")).write.mode("append").partitionBy("run_id", "status").parquet(
        f"{scratch_dir}/{loads.LINES}"
    )
    assert loads.load_new_files(spark, first, scratch_dir, jobs.run_id()) == 0
    assert loads.load_new_files(spark, lines, scratch_dir, jobs.run_id()) == 2
    final = loads.read_committed(spark, scratch_dir)
    assert final.count() == 8
    assert final.groupBy("file_name").count().where("count != 2").count() == 0


def test_lines_loaded_before_are_not_read_again(spark, scratch_dir):
    days = {f"2020-01-0{d}.csv": with_header([f"X;2016;1;X;Export;{d};1;u;1;c"] * d) for d in range(1, 6)}
    line_table(spark, days).repartitionByRange(5, "file_name").write.partitionBy("file_name").parquet(f"{scratch_dir}/inbox")
    inbox = spark.read.parquet(f"{scratch_dir}/inbox")
    done = spark.createDataFrame([(f"2020-01-0{d}.csv",) for d in (1, 2, 3)], "file_name string")
    n_files, _, lines = loads.new_files(inbox, done)
    assert n_files == 2 and lines.count() == 11
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # plans cut longer filters short
    scan = lines._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "2020-01-04.csv" in scan and "2020-01-05.csv" in scan
    assert loads.new_files(inbox, inbox)[0] == 0


def test_refresh_counts_each_file_once(spark, scratch_dir):
    lines = line_table(spark, {"a": with_header(["X;2016;1;X;Export;1;1;u;1;c"]), "b": with_header(["X;2016;1;X;Export;1;1;u;1;c", "X;2015;1;X;Import;1;1;u;1;c"])})
    loads.refresh_year_flow_counts(spark, lines.where("file_name = 'a'"), scratch_dir, jobs.run_id())
    loads.refresh_year_flow_counts(spark, lines, scratch_dir, jobs.run_id())
    loads.refresh_year_flow_counts(spark, lines, scratch_dir, jobs.run_id())
    got = sorted(tuple(r) for r in loads.read_year_flow_report(spark, scratch_dir).collect())
    assert got == [(2015, "Import", 1), (2016, "Export", 2)]


def test_write_report_text_replaces_on_rerun(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    first = jobs.write_report_text(spark, folder, scratch_dir).count()
    assert jobs.write_report_text(spark, folder, scratch_dir).count() == first


def test_year_partitioned_table_reads_back_the_input(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    counts = jobs.write_year_partitioned_table(spark, folder, scratch_dir)
    records = spark.read.parquet(os.path.join(folder, "trade_records.parquet"))
    assert counts.agg(F.sum("n_rows")).first()[0] == records.count()
    stored = spark.read.parquet(scratch_dir).select(*records.columns)
    assert stored.exceptAll(records).count() == 0 and records.exceptAll(stored).count() == 0
    assert os.path.isdir(os.path.join(scratch_dir, "year=__HIVE_DEFAULT_PARTITION__")) == (
        records.where("year IS NULL").count() > 0
    )


def test_command_line_reports_from_text_files(spark, scratch_dir, capsys):
    from tradelens.__main__ import main

    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    main(["reports", "--out", f"{scratch_dir}/out", path])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["Q1"] == "1" and set(printed) == {f"Q{i}" for i in range(1, 8)}
    q1 = [r["line"] for r in read_report(spark, f"{scratch_dir}/out/Q1").collect()]
    assert q1 == ["Brazil\t2"]


def test_out_of_order_files_found_across_slices(spark):
    from tradelens.operators.quality import out_of_order_files

    # Made-up deliveries: f3 arrives first, so f0, f1 and f2 (smaller names) are late.
    files = {f"f{i}.csv": ["x"] for i in range(6)}
    lines = line_table(spark, files).withColumn(
        "arrived_at",
        F.when(F.col("file_name") == "f3.csv", F.lit("2019-12-31 00:00:00").cast("timestamp_ntz")).otherwise(
            F.col("arrived_at")
        ),
    )
    for parts in (1, 3, 6):
        got = sorted(r["file_name"] for r in out_of_order_files(lines, parts).collect())
        assert got == ["f0.csv", "f1.csv", "f2.csv"]
