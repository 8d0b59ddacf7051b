"""Loaded trades, written reports and running counts, kept in one folder and cleaned up.

Loads, reports and streams never change what is stored; they add a new version and then
record it.  So a reader always finds a whole result, but stopped loads, replaced reports
and earlier stream results stay behind until ``remove_leftovers`` is called.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans import loads, reports
from tradelens.sources.lines import parse_lines
from tradelens.sources.writers import read_report
from tradelens.storage import job_folder
from tradelens.streaming.jobs import stream_count_by_year_flow

STREAM_COUNTS = "year_flow_counts"


class TradeStore:
    """A store of its own in the shared folder, for one program.

    It removes only what it has written itself since it was made.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = job_folder(spark, "trade_store")
        self._number = 0
        #: Loads by number, and whether they are still running.
        self._loads: dict[str, bool] = {}
        #: Report versions, the newest finished one, and those being written.
        self._reports: set[str] = set()
        self._current_report: str | None = None
        self._writing: set[str] = set()
        self._streamed = False

    def _next(self) -> str:
        self._number += 1
        return f"r{self._number:08d}"

    def load(self, lines: DataFrame, before_commit: Callable[[], None] | None = None) -> int:
        """Load the files of ``lines`` that aren't loaded yet; return how many.

        ``before_commit`` can check what was written and stop the load by raising.
        """
        run = self._next()
        self._loads[run] = True
        try:
            return loads.load_new_files(self.spark, lines, f"{self.folder}/trades", run, before_commit)
        finally:
            self._loads[run] = False

    def refresh_reports(self, lines: DataFrame) -> None:
        """Write the seven reports of all ``lines`` anew; readers change over when all are there."""
        version = self._next()
        self._reports.add(version)
        self._writing.add(version)
        try:
            reports.run_all_reports(self.spark, parse_lines(lines), f"{self.folder}/reports/{version}")
            self._current_report = max(version, self._current_report or "")
        finally:
            self._writing.discard(version)

    def stream(self, lines: DataFrame) -> DataFrame:
        """Hand newly arrived ``lines`` to the stream of counts per year and flow; return these."""
        lines.repartition("file_name").write.mode("append").parquet(f"{self.folder}/landing")
        counts = stream_count_by_year_flow(self.spark, f"{self.folder}/landing", f"{self.folder}/stream")
        self._streamed = True
        return counts

    def report_lines(self, label: str) -> DataFrame:
        """The lines of the newest version of a report, such as Q1."""
        return read_report(self.spark, f"{self.folder}/reports/{self._current_report}/{label}")

    def trades(self, status: str = loads.LOADED) -> DataFrame:
        """The typed rows of all finished loads, or their quarantined lines."""
        return loads.read_committed(self.spark, f"{self.folder}/trades", status)

    def stream_counts(self) -> DataFrame:
        """The newest counts per year and flow."""
        batches = self._batches()
        return batches.where(F.col("batch") == self._newest_batch()).drop("batch")

    def _batches(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/stream/{STREAM_COUNTS}")

    def _newest_batch(self) -> int:
        return self._batches().agg(F.max("batch")).first()[0] or 0 if self._streamed else 0

    def _remove(self, path: str) -> None:
        """Delete a folder that this store has written."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{path}")
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def remove_leftovers(self) -> None:
        """Remove rows of stopped loads, replaced reports and earlier stream results.

        What is being written stays, as do all current results, and a second call finds
        nothing to do.  A stopped load is redone by the next one, as before.
        """
        # Which loads are over is settled before looking at what they have recorded.
        over = [run for run, running in self._loads.items() if not running]
        recorded = loads.committed_runs(self.spark, f"{self.folder}/trades")
        for run in set(over) - recorded:
            self._remove(f"trades/{loads.LINES}/run_id={run}")
            del self._loads[run]
        for version in self._reports - self._writing - {self._current_report}:
            self._remove(f"reports/{version}")
            self._reports.discard(version)
        for batch in range(self._newest_batch()):
            self._remove(f"stream/{STREAM_COUNTS}/batch={batch}")

    def sizes(self) -> DataFrame:
        """store, n_stored and n_current: rows that lie in each store, and those that a reader
        of the current result gets.  Every store must have been written once."""
        rows = loads.stored_lines(self.spark, f"{self.folder}/trades")
        parts = []

        def add(store: str, stored: DataFrame, current: DataFrame) -> None:
            parts.extend([stored.select(F.lit(store).alias("store"), F.lit(1).alias("s"), F.lit(0).alias("c"))])
            parts.extend([current.select(F.lit(store).alias("store"), F.lit(0).alias("s"), F.lit(1).alias("c"))])

        add("trades", rows.where(F.col("status") == loads.LOADED), self.trades())
        add("quarantine", rows.where(F.col("status") == loads.QUARANTINED), self.trades(loads.QUARANTINED))
        for label in reports.REPORT_COLUMNS:
            versions = [read_report(self.spark, f"{self.folder}/reports/{v}/{label}") for v in sorted(self._reports)]
            add(label, reduce(DataFrame.unionByName, versions), self.report_lines(label))
        add("stream_counts", self._batches(), self.stream_counts())
        counted = reduce(DataFrame.unionByName, parts).groupBy("store").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        names = self.spark.createDataFrame([(n,) for n in ("trades", "quarantine", *reports.REPORT_COLUMNS, "stream_counts")], "store string")
        return names.join(counted, "store", "left").select(
            "store", F.coalesce("s", F.lit(0)).cast("long").alias("n_stored"), F.coalesce("c", F.lit(0)).cast("long").alias("n_current")
        )
