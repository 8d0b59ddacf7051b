"""Streaming jobs over small landed files, stopped and restarted between files.

The delivered lines are made up for the test.
"""

import datetime as dt
import glob
import os
import shutil

from tests.lines import line_table, with_header
from tradelens.operators import aggregates, ranking
from tradelens.sources.lines import good_rows, parse_lines, validate_lines
from tradelens.streaming import jobs

FILES = {
    "b.csv": with_header(["Brazil;2016;1;Horses;Export;100;1;u;1;c", "Brazil;2016;1;Horses;Export;100;1;u;1;c", "bad;line"]),
    "a.csv": with_header(["Chile;2016;2;Grapes;Export;500;1;u;1;c", "Peru;2015;3;Wheat;Import;50;1;u;1;c\r", ""]),
    "c.csv": with_header(["Brazil;2016;2;Grapes;Export;300;1;u;1;c", "Chile;2016;2;Grapes;Import;7;1;u;1;c"]),
}


def land(spark, landing, scratch, names, seq):
    lines = line_table(spark, FILES, hours_apart=1)
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names):
        staged = f"{scratch}/staging/{seq + i}"
        lines.where(f"file_name = '{name}'").coalesce(1).write.parquet(staged)
        target = f"{landing}/{seq + i:04d}.parquet"
        shutil.copyfile(glob.glob(f"{staged}/part-*.parquet")[0], target)
        os.utime(target, (1_000_000 + seq + i,) * 2)


def run_twice(spark, scratch, job):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(spark, landing, scratch, ["b.csv", "a.csv"], 0)
    job(spark, landing, state)
    land(spark, landing, scratch, ["c.csv"], 2)
    out = job(spark, landing, state)
    return out, line_table(spark, FILES)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_after_restart_equal_batch(spark, scratch_dir):
    out, lines = run_twice(spark, scratch_dir, jobs.stream_count_by_year_flow)
    assert bag(out) == bag(aggregates.count_by_year_flow(parse_lines(lines)))


def test_load_after_restart_equals_batch_load(spark, scratch_dir):
    out, lines = run_twice(spark, scratch_dir, jobs.stream_trade_lines_load)
    assert bag(out) == bag(good_rows(validate_lines(lines)))


def test_top_commodity_after_restart(spark, scratch_dir):
    out, lines = run_twice(spark, scratch_dir, jobs.stream_top_commodity_2016)
    assert bag(out) == bag(ranking.top_commodity_by_count(parse_lines(lines)))


def test_first_seen_and_repeated_lines(spark, scratch_dir):
    out, _ = run_twice(spark, f"{scratch_dir}/a", jobs.stream_country_first_seen)
    got = {r["country"]: (r["first_file"], r["n_files"]) for r in out.collect()}
    assert got["Brazil"] == ("b.csv", 2) and got["Chile"] == ("a.csv", 2)
    out, _ = run_twice(spark, f"{scratch_dir}/b", jobs.stream_drop_repeated_lines)
    copies = {(r["file_name"], r["line"]): (r["line_no"], r["n_copies"]) for r in out.collect()}
    assert copies[("b.csv", "Brazil;2016;1;Horses;Export;100;1;u;1;c")] == (2, 2)
    assert ("a.csv", "Peru;2015;3;Wheat;Import;50;1;u;1;c") in copies


def test_arrivals_per_hour(spark, scratch_dir):
    out, _ = run_twice(spark, scratch_dir, jobs.stream_arrivals_per_hour)
    got = sorted((r["window_start"], r["n_files"], r["n_lines"]) for r in out.collect())
    base = dt.datetime(2020, 1, 1, 8)
    assert got == [(base, 1, 3), (base + dt.timedelta(hours=1), 1, 3), (base + dt.timedelta(hours=2), 1, 2)]


def test_watermarked_windows_are_final_when_emitted(spark, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    from tradelens.streaming.sources import line_stream

    def one_file_at_a_time(s, landing):
        return line_stream(s, landing, files_per_batch=1)

    def job(s, landing, state):
        return jobs.stream_windowed_exports_with_watermark(s, landing, state, one_file_at_a_time, delay="30 minutes")

    out, _ = run_twice(spark, scratch_dir, job)
    got = {r["window_start"]: r["export_usd"] for r in out.collect()}
    base = dt.datetime(2020, 1, 1, 8)
    # Files arrive at 8:00, 9:00 and 10:00.  The last arrival puts the watermark at
    # 9:30, so only the 8:00 window is final; the later ones stay open.
    assert got == {base: 200.0}


def test_raw_text_files_stream_like_landed_lines(spark, scratch_dir):
    from tradelens.streaming.sources import text_file_stream

    landing, state = f"{scratch_dir}/text", f"{scratch_dir}/state"
    os.makedirs(landing)
    for i, name in enumerate(["b.csv", "a.csv"]):
        target = f"{landing}/{name}"
        with open(target, "w", newline="") as fh:
            fh.write("\r\n".join(FILES[name]) + "\r\n")
        os.utime(target, (1_000_000 + i,) * 2)
    out = jobs.stream_count_by_year_flow(spark, landing, state, source=text_file_stream)
    lines = line_table(spark, {k: FILES[k] for k in ("b.csv", "a.csv")})
    assert bag(out) == bag(aggregates.count_by_year_flow(parse_lines(lines)))
