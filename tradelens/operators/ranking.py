"""Arg-max and top-k selections.

Per-group winners are picked with ``min`` over an ordered struct, a plain
aggregate that Spark combines map-side, so a group with millions of candidates
never has to sit in one task.  Top-k per group uses ``row_number`` under a
window, which Spark limits on both sides of the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import is_value, mean, no_nan, usd
from tradelens.operators.aggregates import avg_value_by_country, count_by_flow_commodity
from tradelens.operators.filters import filter_trades


def best_per_group(
    df: DataFrame, keys: list[str], score: str, name: str, carry: list[str] | None = None
) -> DataFrame:
    """Per group of ``keys``, the row with the largest ``score``.

    Ties go to the smaller ``name`` in binary order, a null name last.  Rows
    with a null score are not candidates.  Columns in ``carry`` come along.
    """
    carry = carry or []
    ordered = F.struct(
        (-F.col(score)).alias("neg"),
        F.col(name).isNull().alias("name_null"),
        F.col(name).alias("name"),
        F.col(score).alias("score"),
        *[F.col(c).alias(f"carry_{c}") for c in carry],
    )
    best = df.where(F.col(score).isNotNull()).groupBy(*keys).agg(F.min(ordered).alias("best"))
    return best.select(
        *keys,
        F.col("best.name").alias(name),
        F.col("best.score").alias(score),
        *[F.col(f"best.carry_{c}").alias(c) for c in carry],
    )


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_country_by_avg_value(trades: DataFrame, flow: str = "Export") -> DataFrame:
    """The one country with the highest mean value in a flow; ties to the smaller name."""
    return (
        avg_value_by_country(trades, flow)
        .where(F.col("avg_usd").isNotNull())
        .orderBy(F.col("avg_usd").desc(), F.col("country").asc_nulls_last())
        .limit(1)
    )


def top_country_by_avg_value_per_flow(trades: DataFrame) -> DataFrame:
    """For every flow, the country with the highest mean value."""
    means = trades.groupBy("flow", "country").agg(mean(usd()).alias("avg_usd"))
    return best_per_group(means, ["flow"], "avg_usd", "country").select("flow", "country", "avg_usd")


def top_commodity_by_count(trades: DataFrame, year: int = 2016) -> DataFrame:
    """Per flow, the commodity description with most rows in one year."""
    counts = count_by_flow_commodity(trades, year)
    return best_per_group(counts, ["flow"], "n_transactions", "commodity").select(
        "flow", "commodity", "n_transactions"
    )


def _quantity_totals(trades: DataFrame, year: int, keys: list[str]) -> DataFrame:
    q = no_nan(F.col("quantity"))
    return (
        filter_trades(trades, year=year)
        .where(is_value(F.col("quantity")))
        .groupBy(*keys)
        .agg(F.sum(q).alias("total_quantity"))
    )


def top_commodity_by_quantity(trades: DataFrame, year: int = 2016) -> DataFrame:
    """Per flow, the commodity with the largest summed quantity in one year.

    Quantities are added across units, as the question states it.
    """
    totals = _quantity_totals(trades, year, ["flow", "commodity"])
    return best_per_group(totals, ["flow"], "total_quantity", "commodity").select(
        "flow", "commodity", "total_quantity"
    )


def top_commodity_by_quantity_per_unit(trades: DataFrame, year: int = 2016) -> DataFrame:
    """Per flow and unit, the commodity with the largest summed quantity."""
    totals = _quantity_totals(trades, year, ["flow", "unit", "commodity"])
    return best_per_group(totals, ["flow", "unit"], "total_quantity", "commodity").select(
        "flow", "unit", "commodity", "total_quantity"
    )
