"""The seven standard questions' aggregations over trade rows.

Each is one grouped aggregate: Spark aggregates partially before the shuffle,
so only one row per group and task crosses the network.  Values are the
non-null, non-NaN ``trade_usd``; every row counts, copies included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import mean, usd
from tradelens.operators.filters import filter_trades


def count_for_country(trades: DataFrame, country: str = "Brazil") -> DataFrame:
    """Number of rows of one country; no row when it has none."""
    return (
        filter_trades(trades, country=country)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )


def count_by_year_flow(trades: DataFrame) -> DataFrame:
    """Number of rows per year and flow; null keys are groups."""
    return trades.groupBy("year", "flow").agg(F.count(F.lit(1)).alias("n_transactions"))


def avg_value_by_year(trades: DataFrame) -> DataFrame:
    """Unweighted mean value per year."""
    return trades.groupBy("year").agg(mean(usd()).alias("avg_usd"))


def avg_value_by_unit_year_category(
    trades: DataFrame, country: str = "Brazil", flow: str = "Export"
) -> DataFrame:
    """Mean value per unit, year and category for one country and flow."""
    return (
        filter_trades(trades, country=country, flow=flow)
        .groupBy("unit", "year", "category")
        .agg(mean(usd()).alias("avg_usd"))
    )


def value_stats_by_unit_year(trades: DataFrame) -> DataFrame:
    """Largest, smallest and mean single value per unit and year."""
    v = usd()
    return trades.groupBy("unit", "year").agg(
        F.max(v).alias("max_usd"), F.min(v).alias("min_usd"), mean(v).alias("avg_usd")
    )


def value_stats_as_coded(trades: DataFrame) -> DataFrame:
    """Q5 in its legacy form.

    The legacy report job's combiner folds each input split's values of a (unit, year) into one
    partial sum, and the reducer then takes the largest and smallest of those
    partial sums, starting the maximum at the smallest positive double.  Here
    every input partition plays the part of a split; the mean is exact.
    """
    v = usd()
    partial = trades.groupBy(F.spark_partition_id().alias("split"), "unit", "year").agg(
        F.sum(v).alias("s"), F.count(v).alias("n")
    )
    return partial.groupBy("unit", "year").agg(
        F.greatest(F.max("s"), F.lit(4.9e-324)).alias("max_usd"),
        F.min("s").alias("min_usd"),
        F.try_divide(F.sum("s"), F.sum("n").cast("double")).alias("avg_usd"),
    )


def avg_value_by_country(trades: DataFrame, flow: str = "Export") -> DataFrame:
    """Mean value per country within one flow."""
    return (
        filter_trades(trades, flow=flow)
        .groupBy("country")
        .agg(mean(usd()).alias("avg_usd"))
    )


def count_by_flow_commodity(trades: DataFrame, year: int = 2016) -> DataFrame:
    """Number of rows per flow and commodity description within one year."""
    return (
        filter_trades(trades, year=year)
        .groupBy("flow", "commodity")
        .agg(F.count(F.lit(1)).alias("n_transactions"))
    )


def published_statistics(records: DataFrame) -> DataFrame:
    """Records, value and weight per year, country, flow and category; records without a
    year are left out, and a sum without values is 0."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    return (
        records.where(F.col("year").isNotNull())
        .groupBy("year", "country", "flow", "category")
        .agg(F.count(F.lit(1)).alias("n_records"), total("trade_usd"), total("weight_kg"))
    )
