"""Commodity classification rollups: values summed up the code hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import usd


def code_ancestors(codes: DataFrame) -> DataFrame:
    """Pairs (comm_code, ancestor) of every classified code with itself and each
    code above it, found by climbing ``parent_code`` one level per step."""
    parents = codes.select("comm_code", "parent_code").where(F.col("comm_code").isNotNull())
    pairs = parents.select("comm_code", F.col("comm_code").alias("ancestor"))
    frontier = parents.where(F.col("parent_code").isNotNull()).select(
        "comm_code", F.col("parent_code").alias("ancestor")
    )
    while not frontier.isEmpty():
        if not frontier.where("comm_code = ancestor").isEmpty():
            raise ValueError("parent_code chains are cyclic")
        pairs = pairs.unionByName(frontier)
        frontier = frontier.join(
            parents.select(F.col("comm_code").alias("ancestor"), F.col("parent_code").alias("up")), "ancestor"
        ).where(F.col("up").isNotNull()).select("comm_code", F.col("up").alias("ancestor"))
    return pairs


def commodity_hierarchy_export_rollup(records: DataFrame, codes: DataFrame, flow: str = "Export") -> DataFrame:
    """Export value and rows of every chapter, heading and subheading, with each
    code holding its whole subtree.  Trade codes unknown to the classification
    and the all-commodities totals count nowhere."""
    direct = (
        records.where(F.col("flow") == F.lit(flow))
        .groupBy("comm_code")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(usd()), F.lit(0.0)).alias("export_usd"))
    )
    classified = codes.where(F.col("level").isin(2, 4, 6))
    up = direct.join(code_ancestors(classified), "comm_code")
    rolled = up.groupBy(F.col("ancestor").alias("comm_code")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("export_usd").alias("export_usd")
    )
    return (
        classified.select("comm_code", "level")
        .join(rolled, "comm_code", "left")
        .select(
            "comm_code",
            "level",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.col("export_usd"), F.lit(0.0)).alias("export_usd"),
        )
    )
