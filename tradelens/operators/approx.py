"""Cheap estimates over the whole table: distinct counts, quantiles, frequent
codes, and a per-country random sample.

Each estimate is one grouped aggregate whose per-group state has a fixed size
(HyperLogLog++ registers, a quantile summary), merged map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import is_value
from tradelens.operators.distribution import cumulative_counts
from tradelens.operators.joins import null_safe_join

# Copies of one row that are listed at a time when a sample is drawn.
COPIES = 10_000


def approx_distinct_commodities_by_country(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct commodity codes per country (HyperLogLog++)."""
    return (
        records.where(F.col("comm_code").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("comm_code", rsd).cast("double").alias("n_codes_est"))
    )


def approx_value_quantiles_by_unit_year(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of single values per unit and year.

    With ``accuracy`` a the rank error is at most n / a.
    """
    v = F.col("trade_usd")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        records.where(is_value(v))
        .groupBy("unit", "year")
        .agg(F.count(v).alias("n_values"), q.alias("q"))
        .select(
            "unit",
            "year",
            "n_values",
            F.col("q")[0].alias("p50_usd"),
            F.col("q")[1].alias("p90_usd"),
            F.col("q")[2].alias("p99_usd"),
        )
    )


def frequent_commodities_by_year(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Commodity codes making up at least ``share`` of a year's rows, with their counts.

    The (year, code) counts are one partially aggregated pass whose size is bounded
    by the code list, so the counts are exact rather than sketched.
    """
    rows = records.where(F.col("year").isNotNull())
    per_year = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    per_code = rows.where(F.col("comm_code").isNotNull()).groupBy("year", "comm_code").agg(
        F.count(F.lit(1)).alias("n_rows_est")
    )
    return (
        per_code.join(per_year, "year")
        .where(F.col("n_rows_est") >= F.lit(share) * F.col("n"))
        .select("year", "comm_code", "n_rows_est")
    )


def stratified_sample(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly max(1, round(fraction * n)) rows of every ``key`` group, drawn
    uniformly without replacement.

    Rows are known by a hash of their content and the number of their copy, and each copy
    gets a draw of its own from the seed and both; a group's sample is its copies with the
    smallest draws.  The same seed gives the same sample of the same rows, however the
    input is split.  To avoid ranking whole groups, only copies whose draw falls below a
    per-group threshold with a generous margin are ranked; a group whose margin fell
    short is ranked in full, so the count is always exact.
    """
    content = F.struct(F.xxhash64(*df.columns).alias("a"), F.xxhash64(F.lit(1), *df.columns).alias("b"))
    rows = df.withColumn("_row", content)
    counts = rows.groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    # Two steps, so that a row repeated very often doesn't need one long array.
    many = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES)))
    copies = counts.withColumn("_from", many).withColumn(
        "_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES, F.col("_copies")) - 1))
    )
    draw = F.xxhash64(F.lit(seed), "_row", "_copy").bitwiseAND((1 << 53) - 1) / float(1 << 53)
    drawn = copies.select(key, "_row", "_copy", draw.alias("_draw"))
    sizes = counts.groupBy(key).agg(F.sum("_copies").alias("_n")).withColumn(
        "_k", F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("_n"))).cast("long")
    )
    margin = F.col("_k") + 6 * F.sqrt(F.col("_k")) + 20
    sizes = sizes.withColumn("_cut", F.least(F.lit(1.0), margin / F.col("_n")))
    with_cut = null_safe_join(drawn, sizes, [key])
    candidates = with_cut.where(F.col("_draw") < F.col("_cut"))
    have = candidates.groupBy(key).agg(F.count(F.lit(1)).alias("_have"))
    short = null_safe_join(sizes, have, [key], "left").where(F.coalesce(F.col("_have"), F.lit(0)) < F.col("_k"))
    pool = candidates.unionByName(
        null_safe_join(with_cut, short.select(key).withColumn("_short", F.lit(True)), [key])
        .drop("_short")
        .where(F.col("_draw") >= F.col("_cut"))
    )
    ordered = pool.withColumn("_one", F.lit(1)).withColumn("_order", F.struct("_draw", "_row", "_copy"))
    ranked = cumulative_counts(ordered, [key], "_order", "_one")
    chosen = ranked.where(F.col("n_below") < F.col("_k")).groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    found = rows.join(chosen, "_row").distinct()
    return found.withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(*df.columns)
