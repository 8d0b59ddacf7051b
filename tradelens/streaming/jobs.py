"""Streaming jobs over delivered files.

Every job reads the landed files as a stream (through ``source``), keeps its
progress (and any aggregation state) in ``state_dir/checkpoint`` and writes what
it produces below ``state_dir``; running it again resumes after the last
processed file.  Each job runs until the files available now are processed and
returns its current result.

Writes inside ``foreachBatch`` go to a folder named after the batch id and
replace that folder, so a batch replayed after a failure overwrites its own
earlier attempt: every batch counts exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import is_header, strip_cr
from tradelens.operators.quality import canonical_countries
from tradelens.operators.ranking import best_per_group
from tradelens.schema import PARSED_COLUMNS
from tradelens.sources.lines import parse_lines, validate_lines
from tradelens.streaming.sources import line_stream

# Builds the streaming lines of a landing folder: ``line_stream`` for landed
# Parquet line files, ``text_file_stream`` for raw ``;`` text files.
LineSource = Callable[[SparkSession, str], DataFrame]


def _run(stream_writer, state_dir: str, name: str) -> None:
    query = (
        stream_writer.option("checkpointLocation", f"{state_dir}/checkpoint/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str, build: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snapshots = spark.read.parquet(path)
    latest = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(latest, "batch", "left_semi").drop("batch")


def _all_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")


def stream_trade_lines_load(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream
) -> DataFrame:
    """Validate and load landed files as they arrive; return the typed trade table.

    Good lines are appended to ``state_dir/trades`` and bad ones to
    ``state_dir/quarantine``, both per batch.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        validated = validate_lines(batch).persist()
        validated.where(F.col("reason").isNull()).select(*PARSED_COLUMNS).write.mode("overwrite").parquet(
            f"{state_dir}/trades/batch={batch_id}"
        )
        validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{state_dir}/quarantine/batch={batch_id}")
        validated.unpersist()

    _run(source(spark, landing_dir).writeStream.foreachBatch(load), state_dir, "load")
    return _all_batches(spark, f"{state_dir}/trades").select(*PARSED_COLUMNS)


def _snapshot_job(
    spark, landing_dir, state_dir, name, aggregate, finish=None, source: LineSource = line_stream
) -> DataFrame:
    """Stateful streaming aggregate whose complete result is stored after each batch."""
    finish = finish or (lambda df: df)
    result = aggregate(source(spark, landing_dir))
    path = f"{state_dir}/{name}"
    _run(result.writeStream.outputMode("complete").foreachBatch(_batch_writer(path, finish)), state_dir, name)
    return _latest_snapshot(spark, path)


def stream_count_by_year_flow(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream
) -> DataFrame:
    """Year-and-flow transaction counts kept current as files arrive."""
    return _snapshot_job(
        spark,
        landing_dir,
        state_dir,
        "year_flow_counts",
        lambda lines: parse_lines(lines).groupBy("year", "flow").agg(F.count(F.lit(1)).alias("n_transactions")),
        source=source,
    )


def stream_export_mean_by_country(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream, flow: str = "Export"
) -> DataFrame:
    """Each country's number of export values and mean export value, kept current."""

    def aggregate(lines: DataFrame) -> DataFrame:
        v = F.col("trade_usd")
        return (
            parse_lines(lines)
            .where(F.col("flow") == F.lit(flow))
            .groupBy("country")
            .agg(F.count(v).alias("n_values"), F.sum(v).alias("sum_usd"))
        )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "country", "n_values", F.try_divide(F.col("sum_usd"), F.col("n_values").cast("double")).alias("avg_usd")
        )

    return _snapshot_job(spark, landing_dir, state_dir, "export_means", aggregate, finish, source)


def stream_top_commodity_2016(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream, year: int = 2016
) -> DataFrame:
    """Per flow, the commodity with most rows of ``year`` so far."""

    def aggregate(lines: DataFrame) -> DataFrame:
        return (
            parse_lines(lines)
            .where(F.col("year") == F.lit(year))
            .groupBy("flow", "commodity")
            .agg(F.count(F.lit(1)).alias("n_transactions"))
        )

    def finish(counts: DataFrame) -> DataFrame:
        return best_per_group(counts, ["flow"], "n_transactions", "commodity").select(
            "flow", "commodity", "n_transactions"
        )

    return _snapshot_job(spark, landing_dir, state_dir, "top_commodity", aggregate, finish, source)


def stream_arrivals_per_hour(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream
) -> DataFrame:
    """Files and non-header lines per hour of arrival.

    The stream keeps a line count per (hour, file); each stored snapshot rolls
    those up per hour, so a file arriving after its hour has passed still counts.
    """

    def aggregate(lines: DataFrame) -> DataFrame:
        return (
            lines.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"), "file_name")
            .agg(F.count(F.when(~is_header(F.col("line")), 1)).alias("n_lines"))
        )

    def finish(per_file: DataFrame) -> DataFrame:
        return per_file.groupBy("window_start").agg(
            F.countDistinct("file_name").alias("n_files"), F.sum("n_lines").alias("n_lines")
        )

    return _snapshot_job(spark, landing_dir, state_dir, "arrivals", aggregate, finish, source)


def stream_country_first_seen(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream
) -> DataFrame:
    """When and in which file each country value first arrived, and in how many files."""

    def aggregate(lines: DataFrame) -> DataFrame:
        seen = (
            parse_lines(lines, keep=("file_name", "arrived_at"))
            .where(F.col("country").isNotNull())
            .select("country", "file_name", "arrived_at")
            .dropDuplicates(["country", "file_name"])
        )
        return seen.groupBy("country").agg(
            F.min(F.struct("arrived_at", "file_name")).alias("first"), F.count(F.lit(1)).alias("n_files")
        )

    def finish(df: DataFrame) -> DataFrame:
        return df.select(
            "country",
            F.col("first.arrived_at").alias("first_seen_at"),
            F.col("first.file_name").alias("first_file"),
            "n_files",
        )

    return _snapshot_job(spark, landing_dir, state_dir, "country_first_seen", aggregate, finish, source)


def stream_drop_repeated_lines(
    spark: SparkSession, landing_dir: str, state_dir: str, source: LineSource = line_stream
) -> DataFrame:
    """Distinct non-header lines per file with their first line number and copy count.

    Each batch stores its own partial counts; the result merges them, so a file
    split over several batches still comes out right and no state grows with
    the number of distinct lines.
    """
    path = f"{state_dir}/line_copies"

    def partial(batch: DataFrame) -> DataFrame:
        return (
            batch.where(~is_header(F.col("line")))
            .withColumn("text", strip_cr(F.col("line")))
            .groupBy("file_name", "text")
            .agg(F.min("line_no").alias("line_no"), F.count(F.lit(1)).alias("n"))
        )

    writer = source(spark, landing_dir).writeStream.foreachBatch(_batch_writer(path, partial))
    _run(writer, state_dir, "line_copies")
    return (
        _all_batches(spark, path)
        .groupBy("file_name", "text")
        .agg(F.min("line_no").alias("line_no"), F.sum("n").alias("n_copies"))
        .select("file_name", "line_no", F.col("text").alias("line"), "n_copies")
    )


def stream_windowed_exports_with_watermark(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    source: LineSource = line_stream,
    delay: str = "2 hours",
    flow: str = "Export",
) -> DataFrame:
    """Hourly export value by arrival window, each window written once.

    Arrival times are read in the session time zone.  The watermark trails the
    latest arrival by ``delay``; a window is emitted
    (appended to a Parquet sink, exactly once) when the watermark passes its
    end, after which files for it are dropped as too late.
    """
    v = F.col("trade_usd")
    windows = (
        parse_lines(source(spark, landing_dir), keep=("file_name", "arrived_at"))
        .where(F.col("flow") == F.lit(flow))
        .withColumn("event_time", F.col("arrived_at").cast("timestamp"))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"), F.sum(v).alias("export_usd"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "n_rows",
            "n_values",
            F.coalesce(F.col("export_usd"), F.lit(0.0)).alias("export_usd"),
        )
    )
    path = f"{state_dir}/hourly_exports"
    _run(windows.writeStream.outputMode("append").format("parquet").option("path", path), state_dir, "hourly_exports")
    return spark.read.parquet(path)


def _merged_spells(seen: DataFrame, silence: str) -> DataFrame:
    """Times of ``seen`` (country, first, last) joined to spells, which end where nothing
    follows for as long as ``silence``."""
    in_time = Window.partitionBy("country").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") >= before + F.expr(f"interval {silence}"), F.lit(True))
    spells = seen.withColumn("starts", starts).withColumn("spell", F.sum(F.col("starts").cast("int")).over(in_time))
    return spells.groupBy("country", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def _gaps(spells: DataFrame, silence: str) -> DataFrame:
    """country, last_seen_at and resumed_at of the gaps between spells, and of those that last
    by the latest time of all, which the row without a country holds."""
    latest = spells.where("country is null").agg(F.max("last").cast("string")).first()[0]
    now = F.lit(latest).cast("timestamp_ntz")
    following = F.lead("first").over(Window.partitionBy("country").orderBy("first"))
    ended = spells.where("country is not null").select("country", F.col("last").alias("last_seen_at"), following.alias("resumed_at"))
    lasts = F.col("resumed_at").isNotNull() | (now >= F.col("last_seen_at") + F.expr(f"interval {silence}"))
    return ended.where(lasts)


def stream_delivery_gaps(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    areas: DataFrame,
    source: LineSource = line_stream,
    silence: str = "24 hours",
) -> DataFrame:
    """Times in which no data of a listed country arrived for as long as ``silence``.

    The state is one row per country and spell of arrivals without such a gap, so it grows
    with the gaps, not with the files, and files may come in any order.  Each batch stores
    the new state and, in ``state_dir/new_gaps``, the gaps that it was the first to find,
    also while they last.  ``resumed_at`` is null for a gap that lasts by the latest arrival
    of all files, those without data included.  ``areas`` is the country list.
    """
    path, found = f"{state_dir}/spells", f"{state_dir}/new_gaps"
    schema = "country string, first timestamp_ntz, last timestamp_ntz"

    def update(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop starts from the state before it, too.
        earlier = batch.sparkSession.read.schema(schema + ", batch long").parquet(path) if batch_id else None
        known = earlier.where(F.col("batch") == batch_id - 1).drop("batch") if batch_id else batch.sparkSession.createDataFrame([], schema)
        rows = parse_lines(batch, keep=("arrived_at",)).select("country", "arrived_at").distinct().persist()
        names = canonical_countries(rows, areas)
        seen = rows.join(names, "country").select(F.col("canonical").alias("country"), "arrived_at").distinct()
        seen = seen.select("country", F.col("arrived_at").alias("first"), F.col("arrived_at").alias("last"))
        latest = batch.agg(F.max("arrived_at").alias("last")).where("last is not null")
        clock = known.where("country is null").select("last").union(latest).agg(F.max("last").alias("last")).where("last is not null")
        spells = _merged_spells(known.where("country is not null").union(seen), silence)
        spells.union(clock.select(F.lit(None).cast("string"), "last", "last")).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        now = batch.sparkSession.read.schema(schema).parquet(f"{path}/batch={batch_id}")
        new = _gaps(now, silence).join(_gaps(known, silence), ["country", "last_seen_at"], "left_anti")
        new.write.mode("overwrite").parquet(f"{found}/batch={batch_id}")
        rows.unpersist()

    _run(source(spark, landing_dir).writeStream.foreachBatch(update), state_dir, "delivery_gaps")
    return _gaps(_latest_snapshot(spark, path), silence)
