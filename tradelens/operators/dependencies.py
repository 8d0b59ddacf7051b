"""Which columns of the trade records decide others, and how often the rule is broken."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DESCRIPTIVE = ("country", "year", "comm_code", "commodity", "flow", "unit", "category")


def column_dependencies(records: DataFrame, columns: tuple[str, ...] = DESCRIPTIVE) -> DataFrame:
    """For every column and every other one, how far the first decides the second.

    Each value of ``determinant`` has a usual, most frequent value of ``dependent``.
    ``n_exceptions`` rows hold another one; without exceptions the first column decides the
    second.  ``n_ambiguous`` of the ``n_values`` determining values come with several.
    ``strength`` is the share of wrong guesses that knowing the first column saves, against
    always guessing the second one's most frequent value: 0 for none, 1 for all, null if
    the second column has one value only.  Null counts as a value.

    The records are read once.  Every row gives one entry per pair of columns, which are
    counted before they are shuffled; what remains grows with the columns' different values.
    """
    text = {c: F.col(c).cast("string") for c in columns}
    entries = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), text[a].alias("x"), text[b].alias("y"))
        for a, b in combinations(columns, 2)
    ]
    counted = (
        records.select(F.explode(F.array(*entries)).alias("pair"))
        .select("pair.*")
        .groupBy("a", "b", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    both_ways = F.array(
        F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("value")),
        F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("value")),
    )
    by_value = (
        counted.select(F.explode(both_ways).alias("way"), "n")
        .select("way.*", "n")
        .groupBy("determinant", "dependent", "value")
        .agg(F.sum("n").alias("n"), F.max("n").alias("usual"), F.count(F.lit(1)).alias("k"))
    )
    rules = by_value.groupBy("determinant", "dependent").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.col("k") > 1, 1)).alias("n_ambiguous"),
        F.sum(F.col("n") - F.col("usual")).alias("n_exceptions"),
        F.max("n").alias("most_frequent"),
    )
    # The opposite rule knows how often this one's dependent column has its most frequent value.
    opposites = Window.partitionBy(F.array_sort(F.array("determinant", "dependent")))
    guessed = F.sum("most_frequent").over(opposites) - F.col("most_frequent")
    return rules.withColumn("missed", F.col("n_rows") - guessed).select(
        "determinant",
        "dependent",
        "n_rows",
        "n_values",
        "n_ambiguous",
        "n_exceptions",
        F.try_divide(F.col("missed") - F.col("n_exceptions"), F.col("missed")).alias("strength"),
    )
