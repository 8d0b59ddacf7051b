"""Connected components of large link tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.store import stored

#: Rows of a matrix of links that are worked on at a time.
ROWS = 128


def component_labels(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node of ``links`` (a, b).

    Each round merges every node into its smallest neighbour and keeps the links between
    what is still apart, so the links shrink by a factor each time and nothing but their
    number reaches the driver.  The smallest node of a component never moves.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        to = stored(ends.groupBy(F.col("l.a").alias("node")).agg(F.min("l.b").alias("least")).select("node", F.least("node", "least").alias("to")), "merges")
        move = lambda df, name: (
            df.join(to.select(F.col("node").alias(name), F.col("to").alias("__to")), name, "left")
            .withColumn(name, F.coalesce("__to", name))
            .drop("__to")
        )
        labels = stored(move(labels, "component"), "labels")
        links = stored(move(move(links, "a"), "b").where("a <> b").distinct(), "links")
    return labels


def spanning_links(linked) -> "list[tuple[int, int]]":
    """Positions (member, smallest member of its group) for a square matrix of links."""
    import numpy as np

    n = len(linked)
    group = np.arange(n)
    while True:
        least = np.concatenate([np.where(linked[i : i + ROWS], group, n).min(axis=1) for i in range(0, n, ROWS)])
        least = np.minimum(least, group)
        least = least[least]
        if (least == group).all():
            break
        group = least
    moved = np.flatnonzero(group != np.arange(n))
    return list(zip(moved.tolist(), group[moved].tolist(), strict=True))
