"""Lasting changes in what a unit of a commodity costs.

A price series is a code's yearly value per unit of quantity.  Single odd years are
smoothed away; then it is cut into levels such that the squared distances of the log prices
from their level's mean, plus a price for every level, are smallest over all divisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import is_finite_positive
from tradelens.operators.analytics import unit_value_by_commodity_year

SERIES = ("comm_code", "unit", "flow")

# Median distance of two neighbouring values of normal noise, in standard deviations.
MEDIAN_STEP = 0.9539


def _cheapest_cuts(n: Column, sums: Column, squares: Column, price: Column, shortest: int) -> Column:
    """Where the levels of the cheapest division begin, counted from 0.

    ``sums`` and ``squares`` hold running totals that start with 0.  The best division of
    the first t values extends the best one of some shorter beginning by one level, so
    each t looks only at the divisions found before it.
    """

    def extended(best: Column, start: Column, end: Column) -> Column:
        total = F.get(sums, end) - F.get(sums, start)
        spread = F.get(squares, end) - F.get(squares, start) - total * total / (end - start)
        shorter = F.get(best, start)
        return F.struct(
            F.when(end - start >= shortest, shorter["cost"] + spread + price).otherwise(F.lit(float("inf"))).alias("cost"),
            F.concat(shorter["starts"], F.array(start)).alias("starts"),
        )

    nothing = F.struct(F.lit(0.0).alias("cost"), F.array().cast("array<int>").alias("starts"))
    divisions = F.aggregate(
        F.sequence(F.lit(1), n),
        F.array(nothing),
        lambda best, end: F.concat(
            best,
            F.array(
                F.array_min(
                    F.transform(
                        F.sequence(F.lit(0), F.greatest(end - shortest, F.lit(0))),
                        lambda start: extended(best, start, end),
                    )
                )
            ),
        ),
    )
    return F.get(divisions, n)["starts"]


def unit_value_breaks(records: DataFrame, shortest: int = 2, least_change: float = 0.1) -> DataFrame:
    """Years in which a commodity's value per unit moves to another level and stays there.

    Each year counts with the median of itself and its two neighbours, the first and last
    with that of the year next to them.  So one odd year is no break, and a change in the
    last year isn't one yet.  A level lasts at least ``shortest`` reported years and costs
    ``2 s² ln n`` for n years whose usual yearly noise is s, and at least what a change by
    ``least_change`` over two shortest levels would gain.  Years without a positive, finite
    value and quantity are left out; series too short for two levels have no break.

    Returns, per break, the last year of the old level, the first year of the new one, both
    levels (geometric means of the smoothed prices), the change between them and the number of the series' levels.
    One task works on one series at a time: a row per year, however many records there are.
    """
    x, smooth = F.col("x"), F.col("smooth")
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    before, after = F.lag("x").over(by_year), F.lead("x").over(by_year)
    middle = F.when(before.isNotNull() & after.isNotNull(), F.sort_array(F.array(before, x, after))[1])
    yearly = (
        unit_value_by_commodity_year(records)
        .where(F.col("year").isNotNull() & is_finite_positive(F.col("unit_value")))
        .select(*SERIES, "year", F.log("unit_value").alias("x"))
        .select(*SERIES, "year", F.abs(x - before).alias("step"), middle.alias("m"))
        .withColumn("smooth", F.coalesce("m", F.lead("m").over(by_year), F.lag("m").over(by_year)))
        .select(
            *SERIES,
            "step",
            F.struct(
                "year", F.sum(smooth).over(by_year).alias("s"), F.sum(smooth * smooth).over(by_year).alias("q")
            ).alias("point"),
        )
    )
    series = (
        yearly.groupBy(*SERIES)
        .agg(
            F.sort_array(F.collect_list("point")).alias("points"),
            F.count(F.lit(1)).cast("int").alias("n"),
            (F.median("step") / MEDIAN_STEP).alias("noise"),
        )
        .where(F.col("n") >= max(2 * shortest, 3))
        .withColumn("sums", F.concat(F.array(F.lit(0.0)), F.col("points.s")))
        .withColumn("squares", F.concat(F.array(F.lit(0.0)), F.col("points.q")))
    )
    smallest_gain = F.log(F.lit(1 + least_change)) ** 2 * shortest / 2
    price = F.greatest(2 * F.log("n") * F.col("noise") ** 2, smallest_gain)
    starts = _cheapest_cuts(F.col("n"), F.col("sums"), F.col("squares"), price, shortest)
    cut = series.withColumn("starts", starts).withColumn("n_levels", F.size("starts"))

    def level(start: Column, end: Column) -> Column:
        return F.exp((F.get("sums", end) - F.get("sums", start)) / (end - start))

    i = F.col("i")
    begin, previous = F.get("starts", i), F.get("starts", i - 1)
    return (
        cut.where(F.col("n_levels") > 1)
        .withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n_levels") - 1)))
        .select(
            *SERIES,
            F.get("points", begin - 1)["year"].alias("last_year_before"),
            F.get("points", begin)["year"].alias("year"),
            level(previous, begin).alias("level_before"),
            level(begin, F.coalesce(F.get("starts", i + 1), F.col("n"))).alias("level_after"),
            "n_levels",
        )
        .withColumn("change", F.col("level_after") / F.col("level_before") - 1)
    )
