"""How many different commodity codes have arrived, from small stored summaries.

Exact counts of different codes can't be added up: a code that comes again must not count
twice.  So each load stores a sketch of the codes per day of arrival.  Sketches merge
without the lines behind them, and the counts they give are within about two percent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans.loads import new_files, read_or_none
from tradelens.schema import TOTAL_CODE
from tradelens.sources.lines import parse_lines

SKETCHES, SKETCHED = "code_sketches", "sketched_files"

# 2 ** 14 buckets: a standard error of 0.8 percent in at most 16 KB a day.
SKETCH_SIZE = 14


def add_code_sketches(spark: SparkSession, lines: DataFrame, state_dir: str, run_id: str) -> int:
    """Store sketches of the codes in files not seen before; return the number of files.

    Files count once they are recorded, after their sketches are written, so a run that
    stops in between leaves nothing that a reader sees and is made up for by the next one.
    """
    n_files, files, fresh = new_files(lines, read_or_none(spark, f"{state_dir}/{SKETCHED}"))
    if n_files == 0:
        return 0
    codes = parse_lines(fresh, keep=("arrived_at",)).where(F.col("comm_code") != F.lit(TOTAL_CODE))
    daily = codes.groupBy(F.to_date("arrived_at").alias("arrived_on")).agg(
        F.hll_sketch_agg("comm_code", F.lit(SKETCH_SIZE)).alias("codes")
    )
    daily.write.mode("overwrite").parquet(f"{state_dir}/{SKETCHES}/run_id={run_id}")
    files.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{state_dir}/{SKETCHED}")
    return n_files


def distinct_codes_by_arrival(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per day of arrival, about how many different codes came that day and up to that day.

    Reads the stored sketches only.  Lines without an arrival time form a day of their own,
    null, which comes first.  The running merge is one task over a row per day.
    """
    recorded = read_or_none(spark, f"{state_dir}/{SKETCHED}")
    if recorded is None:
        raise FileNotFoundError(f"no recorded sketches in {state_dir}")
    sketches = spark.read.schema("arrived_on date, codes binary, run_id string").parquet(f"{state_dir}/{SKETCHES}")
    daily = (
        sketches.join(recorded.select("run_id").distinct(), "run_id", "left_semi")
        .groupBy("arrived_on")
        .agg(F.hll_union_agg("codes").alias("codes"))
    )
    so_far = Window.orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "arrived_on",
        F.hll_sketch_estimate("codes").alias("n_codes"),
        F.hll_sketch_estimate(F.hll_union_agg("codes").over(so_far)).alias("n_codes_to_date"),
    )
