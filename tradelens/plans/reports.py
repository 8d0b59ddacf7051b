"""The seven standard reports, written as text and refreshed together.

``run_all_reports`` reads the delivered lines once.  Each parsed row is tagged
with the reports it feeds, and one grouped aggregate computes the figures of
all seven at once; the small aggregate is checkpointed and each report is cut
from it and written.  So a full refresh costs one scan and one shuffle of the
input however many reports there are.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.ranking import best_per_group
from tradelens.sources.writers import REPORT_LAYOUTS, read_report, write_report

# Report labels with their result columns and the columns the written lines sort by.
REPORT_COLUMNS = {
    "Q1": (["country", "n_transactions"], ["country"]),
    "Q2": (["year", "flow", "n_transactions"], ["year", "flow"]),
    "Q3": (["year", "avg_usd"], ["year"]),
    "Q4": (["unit", "year", "category", "avg_usd"], ["unit", "year", "category"]),
    "Q5": (["unit", "year", "max_usd", "min_usd", "avg_usd"], ["unit", "year"]),
    "Q6": (["country", "avg_usd"], ["country"]),
    "Q7": (["flow", "commodity", "n_transactions"], ["flow"]),
}


def _tag(label: str, cond: Column | None, s1=None, s2=None, year=None) -> Column:
    none = F.lit(None).cast("string")
    entry = F.struct(
        F.lit(label).alias("report"),
        (s1 if s1 is not None else none).alias("s1"),
        (s2 if s2 is not None else none).alias("s2"),
        (year if year is not None else F.lit(None).cast("int")).alias("year"),
    )
    return entry if cond is None else F.when(cond, entry)


def report_figures(
    parsed: DataFrame, country: str = "Brazil", flow: str = "Export", year: int = 2016
) -> DataFrame:
    """Counts, sums and extremes of every group of all seven reports, in one aggregate."""
    c, f, y = F.col("country"), F.col("flow"), F.col("year")
    tags = F.array(
        _tag("Q1", c == F.lit(country), s1=c),
        _tag("Q2", None, s1=f, year=y),
        _tag("Q3", None, year=y),
        _tag("Q4", (c == F.lit(country)) & (f == F.lit(flow)), s1=F.col("unit"), s2=F.col("category"), year=y),
        _tag("Q5", None, s1=F.col("unit"), year=y),
        _tag("Q6", f == F.lit(flow), s1=c),
        _tag("Q7", y == F.lit(year), s1=f, s2=F.col("commodity")),
    )
    v = F.col("trade_usd")
    return (
        parsed.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("t"), "trade_usd")
        .groupBy("t.report", "t.s1", "t.s2", "t.year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(v).alias("n_values"),
            F.sum(v).alias("sum_usd"),
            F.max(v).alias("max_usd"),
            F.min(v).alias("min_usd"),
        )
    )


def reports_from_figures(figures: DataFrame) -> dict[str, DataFrame]:
    """The seven report results cut from ``report_figures``."""

    def part(label: str) -> DataFrame:
        return figures.where(F.col("report") == F.lit(label))

    avg = F.try_divide(F.col("sum_usd"), F.col("n_values").cast("double")).alias("avg_usd")
    q6 = part("Q6").select(F.col("s1").alias("country"), avg).where(F.col("avg_usd").isNotNull())
    q7 = part("Q7").select(
        F.col("s1").alias("flow"), F.col("s2").alias("commodity"), F.col("n").alias("n_transactions")
    )
    return {
        "Q1": part("Q1").select(F.col("s1").alias("country"), F.col("n").alias("n_transactions")),
        "Q2": part("Q2").select("year", F.col("s1").alias("flow"), F.col("n").alias("n_transactions")),
        "Q3": part("Q3").select("year", avg),
        "Q4": part("Q4").select(F.col("s1").alias("unit"), "year", F.col("s2").alias("category"), avg),
        "Q5": part("Q5").select(F.col("s1").alias("unit"), "year", "max_usd", "min_usd", avg),
        "Q6": q6.orderBy(F.col("avg_usd").desc(), F.col("country").asc_nulls_last()).limit(1),
        "Q7": best_per_group(q7, ["flow"], "n_transactions", "commodity").select(
            "flow", "commodity", "n_transactions"
        ),
    }


def write_one_report(report: DataFrame, label: str, out_dir: str) -> str:
    """Write one report in its layout to ``out_dir/<label>``, replacing earlier lines."""
    path = f"{out_dir.rstrip('/')}/{label}"
    write_report(report, path, REPORT_LAYOUTS[label], REPORT_COLUMNS[label][1])
    return path


def run_all_reports(spark: SparkSession, parsed: DataFrame, out_dir: str) -> DataFrame:
    """Refresh all seven reports below ``out_dir`` from one read of ``parsed``.

    The figures of all reports are computed once and checkpointed; the seven
    small report writes then run as concurrent Spark jobs.  Returns one row per
    report with the number of lines written.  A failing write raises, so the
    run fails rather than leaving a stale report.
    """
    figures = report_figures(parsed).checkpoint(eager=True)
    results = reports_from_figures(figures)
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        paths = dict(zip(results, pool.map(lambda item: write_one_report(item[1], item[0], out_dir), results.items())))
    counts = [read_report(spark, path).select(F.lit(label).alias("report")) for label, path in paths.items()]
    written = reduce(DataFrame.unionByName, counts).groupBy("report").agg(F.count(F.lit(1)).alias("n_lines"))
    labels = spark.createDataFrame([(k,) for k in REPORT_COLUMNS], "report string")
    return labels.join(written, "report", "left").select(
        "report", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines")
    )
