"""Loading delivered lines into the typed trade table.

Good lines are appended to the typed table and bad lines quarantined with their
reason; a line is judged once, so it lands in exactly one of the two.  The
incremental load remembers which files it has committed, so every run loads only
new files, and a run that stopped half-way is redone without doubling rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.schema import LINE_SCHEMA, PARSED_COLUMNS
from tradelens.sources.lines import parse_lines, refused_files, validate_lines

LINES, MANIFEST = "lines", "loaded_files"
LOADED, QUARANTINED = "loaded", "quarantined"
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def _judged(validated: DataFrame) -> DataFrame:
    """One row per line for a single write: typed fields for a loaded line, text
    and reason for a quarantined one, and ``status`` to partition by."""
    good = F.col("reason").isNull()
    typed = [c for c in PARSED_COLUMNS if c not in ("file_name", "line_no")]
    return validated.select(
        "file_name",
        "line_no",
        *[F.when(good, F.col(c)).alias(c) for c in typed],
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        F.when(good, F.lit(LOADED)).otherwise(F.lit(QUARANTINED)).alias("status"),
    )


def stored_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """The written lines; the schema is given, as a load of header lines only writes no file."""
    schema = _judged(validate_lines(spark.createDataFrame([], LINE_SCHEMA))).schema
    return spark.read.schema(schema.add("run_id", "string")).parquet(f"{target_dir}/{LINES}")


def load_lines(lines: DataFrame, target_dir: str, mode: str = "overwrite") -> None:
    """Validate ``lines`` and write the typed table and the quarantine below ``target_dir``.

    Both come out of one pass and one write, partitioned by ``status``: the
    typed table is ``lines/status=loaded`` and the quarantine (file, line
    number, text and reason) ``lines/status=quarantined``.
    """
    _judged(validate_lines(lines)).write.mode(mode).partitionBy("status").parquet(f"{target_dir}/{LINES}")


def read_loaded(spark: SparkSession, target_dir: str) -> DataFrame:
    """The typed trade table written by a load."""
    rows = stored_lines(spark, target_dir)
    return rows.where(F.col("status") == F.lit(LOADED)).select(*PARSED_COLUMNS)


def read_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """The quarantined lines of a load, with their reasons."""
    rows = stored_lines(spark, target_dir)
    return rows.where(F.col("status") == F.lit(QUARANTINED)).select(*QUARANTINE_COLUMNS)


TRADES, REFUSED = "trades", "refused_files"


def load_whole_files(lines: DataFrame, target_dir: str) -> None:
    """Load the files whose every line the reports can read, and list the others.

    The list of refused files (``refused_files``: first bad line, reason, number of bad
    lines) is written first and the typed rows of all other files (``trades``) follow
    from it, so that a file loads whole or not at all.  Both replace an earlier load.
    """
    spark = lines.sparkSession
    refused = refused_files(lines)
    refused.write.mode("overwrite").parquet(f"{target_dir}/{REFUSED}")
    names = spark.read.schema(refused.schema).parquet(f"{target_dir}/{REFUSED}").select("file_name")
    accepted = parse_lines(lines).join(names, "file_name", "left_anti")
    accepted.select(*PARSED_COLUMNS).write.mode("overwrite").parquet(f"{target_dir}/{TRADES}")


def read_whole_files(spark: SparkSession, target_dir: str) -> DataFrame:
    """The typed rows that ``load_whole_files`` wrote."""
    schema = parse_lines(spark.createDataFrame([], LINE_SCHEMA)).select(*PARSED_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{target_dir}/{TRADES}")


def _committed_files(spark: SparkSession, target_dir: str) -> DataFrame | None:
    return read_or_none(spark, f"{target_dir}/{MANIFEST}")


def committed_runs(spark: SparkSession, target_dir: str) -> set[str]:
    """The runs whose rows count, one for each load that found new files."""
    committed = _committed_files(spark, target_dir)
    return set() if committed is None else {r["run_id"] for r in committed.select("run_id").distinct().collect()}


def new_files(lines: DataFrame, done: DataFrame | None) -> tuple[int, DataFrame, DataFrame]:
    """The files of ``lines`` that ``done`` doesn't name: how many, their names and their lines.

    Finding them reads the names alone.  The lines are then read within the first and
    last new name, so the scan skips folders and blocks that hold only files with
    earlier or later names; where names follow time, that is everything loaded before.
    """
    files = lines.select("file_name").distinct().where(F.col("file_name").isNotNull())
    if done is not None:
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    files = files.checkpoint(eager=True)
    n_files, first, last = files.agg(F.count(F.lit(1)), F.min("file_name"), F.max("file_name")).first()
    in_range = lines.where(F.col("file_name").between(F.lit(first), F.lit(last)))
    return n_files, files, in_range.join(files, "file_name", "left_semi")


def load_new_files(
    spark: SparkSession, lines: DataFrame, target_dir: str, run_id: str, before_commit: Callable[[], None] | None = None
) -> int:
    """Load every file of ``lines`` that no earlier run committed; return how many.

    Rows go to partitions named after the run, and a file counts as loaded only
    once the manifest row for it is written after its rows.  Rows of a run that
    stopped before its manifest entry are ignored by readers (their run never
    committed), and the files are loaded again by the next run.  ``before_commit`` is
    called between the two; if it raises, the run has loaded nothing.
    """
    n_files, files, new_lines = new_files(lines, _committed_files(spark, target_dir))
    if n_files == 0:
        return 0
    judged = _judged(validate_lines(new_lines)).withColumn("run_id", F.lit(run_id))
    judged.write.mode("append").partitionBy("run_id", "status").parquet(f"{target_dir}/{LINES}")
    if before_commit:
        before_commit()
    files.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{target_dir}/{MANIFEST}")
    return n_files


def read_committed(spark: SparkSession, target_dir: str, status: str = LOADED) -> DataFrame:
    """Rows of committed runs only: each file's rows from the run that committed it."""
    committed = _committed_files(spark, target_dir)
    if committed is None:
        raise FileNotFoundError(f"no committed load in {target_dir}")
    rows = stored_lines(spark, target_dir).where(F.col("status") == F.lit(status))
    columns = PARSED_COLUMNS if status == LOADED else QUARANTINE_COLUMNS
    return rows.join(committed.select("file_name", "run_id"), ["file_name", "run_id"], "left_semi").select(
        *columns
    )


COUNTED, REPORT = "counted_files", "report"


def refresh_year_flow_counts(spark: SparkSession, lines: DataFrame, state_dir: str, run_id: str) -> int:
    """Add the (year, flow) counts of files not counted before to the stored report.

    Each run writes a new version of the report (the last committed version plus
    the new files' counts, upserted by key) and then records the files it
    counted together with that version.  Readers take the newest version named
    in the record, so a run that stops before recording leaves no trace and a
    file is never counted twice.  Returns the number of files counted.
    """
    from tradelens.operators.aggregates import count_by_year_flow

    counted = read_or_none(spark, f"{state_dir}/{COUNTED}")
    n_files, files, new_lines = new_files(lines, counted)
    if n_files == 0:
        return 0
    fresh = count_by_year_flow(parse_lines(new_lines))
    previous = read_year_flow_report(spark, state_dir) if counted is not None else None
    if previous is not None:
        merged = (
            previous.unionByName(fresh)
            .groupBy("year", "flow")
            .agg(F.sum("n_transactions").alias("n_transactions"))
        )
    else:
        merged = fresh
    merged.write.mode("overwrite").parquet(f"{state_dir}/{REPORT}/version={run_id}")
    files.withColumn("version", F.lit(run_id)).write.mode("append").parquet(f"{state_dir}/{COUNTED}")
    return n_files


def read_year_flow_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest committed version of the stored (year, flow) report."""
    counted = read_or_none(spark, f"{state_dir}/{COUNTED}")
    if counted is None:
        raise FileNotFoundError(f"no committed report in {state_dir}")
    latest = counted.agg(F.max("version").alias("version"))
    return (
        spark.read.parquet(f"{state_dir}/{REPORT}")
        .join(latest, "version", "left_semi")
        .select("year", "flow", F.col("n_transactions").cast("long").alias("n_transactions"))
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
