"""Exact order statistics within groups, safe for heavily skewed groups.

A window partitioned by the group would put a whole group in one task, and one
commodity or unit can hold a third of all rows.  Instead, values are first
reduced to distinct (group, value) counts, then range-partitioned by
(group, value): a big group is spread over many partitions, each holding a
contiguous slice of its sorted values.  Cumulative counts are computed inside
each slice and shifted by the totals of the slices before it, which form a small
table (at most one row per partition and group).

Ranks of single rows need no counts of values: the rows themselves are dealt out in
the same way, and the counts above are those of a group's rows in each part.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.joins import null_safe_join


def cumulative_counts(df: DataFrame, keys: list[str], value: str, weight: str, partitions: int | None = None) -> DataFrame:
    """For each row of ``df`` (distinct per ``keys`` + ``value``), add
    ``n_below``: total ``weight`` of the same group at smaller values, and
    ``n_group``: total ``weight`` of the group.

    The range-partitioned slices are checkpointed so that the slice a row lands
    in is fixed, even if a lost executor forces a recomputation.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(partitions, *keys, value)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_slice = F.coalesce(
        F.sum(weight).over(
            Window.partitionBy("_slice", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    local = sliced.withColumn("_local", before_in_slice)
    totals = sliced.groupBy("_slice", *keys).agg(F.sum(weight).alias("_slice_total"))
    offsets = totals.select(
        "_slice",
        *keys,
        F.coalesce(
            F.sum("_slice_total").over(
                Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_slice_total").over(Window.partitionBy(*keys)).alias("n_group"),
    )
    joined = null_safe_join(local, offsets, ["_slice", *keys])
    return joined.withColumn("n_below", (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_slice", "_local", "_offset"
    )


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct (group, value) pairs with their number of rows in ``n``."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))


def ranked_rows(df: DataFrame, keys: list[str], value: str, rank: Column, *ties: Column) -> DataFrame:
    """``df`` with ``n_group``, the number of rows of the group, and ``rank``: a ranking
    function over the group's rows by ``value``.

    Rows move once into parts of the sorted values and once more to be ranked there; only
    row counts are added up across parts.  ``ties`` may deal equal values out over parts,
    where the ranking function tells them apart anyway.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.repartitionByRange(partitions, *keys, value, *ties)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counted = cumulative_counts(value_counts(parted, keys, "_part"), keys, "_part", "n")
    # A border between parts cuts one group at most, so these are two rows per part at most.
    cut = counted.where(F.col("n_group") > F.col("n")).select("_part", *keys, "n_below", "n_group")
    group = Window.partitionBy("_part", *keys).orderBy(value)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = parted.withColumns({"_rank": rank.over(group), "_n": F.count(F.lit(1)).over(whole)})
    joined = null_safe_join(local, F.broadcast(cut), ["_part", *keys], "left")
    return joined.withColumns(
        {
            "n_group": F.coalesce("n_group", "_n"),
            "rank": F.coalesce("n_below", F.lit(0)) + F.col("_rank"),
        }
    ).drop("_part", "_rank", "_n", "n_below")


def group_medians(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an
    even count); rows with a null value are ignored."""
    df = df.where(F.col(value).isNotNull()).select(*keys, value)
    tie = (F.monotonically_increasing_id() % 128).cast("byte")
    middle = ranked_rows(df, keys, value, F.row_number(), tie).where(
        (F.col("rank") == F.floor((F.col("n_group") + 1) / 2)) | (F.col("rank") == F.floor(F.col("n_group") / 2) + 1)
    )
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(out))


def percent_rank_within(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``df`` with ``n_group`` and ``pct_rank``: the share of the group's other
    rows that have a smaller value; equal values share a rank."""
    ranked = ranked_rows(df, keys, value, F.rank())
    pct = F.when(F.col("n_group") > 1, (F.col("rank") - 1) / (F.col("n_group") - 1)).otherwise(F.lit(0.0))
    return ranked.withColumn("pct_rank", pct).drop("rank")
