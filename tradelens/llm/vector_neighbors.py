"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest reference points, in order.  Inverted lists by
reference point bring together vectors that may be close; pairs that share enough
reference points are then compared exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tradelens.llm.components import component_labels, spanning_links
from tradelens.llm.store import least_hashes, stored

#: Vectors in a block of an inverted list; two blocks meet in one task.
BLOCK_VECTORS = 1024


def _unit(vectors: pd.Series, dims: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones count as filled with zeros."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    # Scaled by the largest component first, so that squares stay within range.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, nearest: int = 8, shared: int = 2) -> DataFrame:
    """vec_id, n_links, component_id and kept of ``vectors`` (vec_id, embedding).

    Vectors link if their cosine is at least ``cosine`` and they share ``shared`` of their
    ``nearest`` reference points, or all of them if there are fewer.  The index is fitted on a sample of two times the square
    root of the number of vectors, so lists grow with that root too; every vector is
    indexed.  component_id is the smallest vec_id that links lead to, kept marks the
    vectors that have their own.  Equal vectors are compared once and count as linked.
    Null or zero vectors, and those with null or non-finite components, link with nothing.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", fine) & F.exists("embedding", lambda x: x != 0)
    own_id = F.coalesce(F.col("vec_id").cast("long"), F.xxhash64("embedding"))
    rows = vectors.select(own_id.alias("vec_id"), F.when(usable, F.col("embedding")).alias("embedding"))
    nodes = stored(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct_vectors",
    )
    n, dims = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = least_hashes(nodes, max(2 * nearest, math.isqrt(4 * n)), "node").select("embedding").toPandas()
    points = _unit(sample["embedding"], dims or 1)
    # Reference points that nearly coincide would crowd out all others around a large group.
    points = points[np.tril(points @ points.T, -1).max(axis=1, initial=-1) < cosine - 0.15]
    nearest = min(nearest, max(len(points), 1))
    # Vectors in a narrow cone may leave a single point, which is then all that a pair can share.
    shared = min(shared, nearest)
    known = vectors.sparkSession.sparkContext.broadcast(points)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK_VECTORS):
                part = batch[low : low + BLOCK_VECTORS]
                closeness = _unit(part["embedding"], dims) @ known.value.T
                order = np.argsort(-closeness, axis=1, kind="stable")[:, :nearest]
                yield part.assign(points=list(order.astype(np.int32)))

    described = StructType([*nodes.schema.fields, StructField("points", ArrayType(IntegerType()))])
    indexed = stored(nodes.mapInPandas(describe, described), "permutations")
    # A pair that shares some points shares one of the first, in the order of their numbers.
    lists = indexed.withColumn("list", F.explode(F.slice(F.array_sort("points"), 1, max(1, nearest - shared + 1))))
    blocks = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = lists.join(blocks, "list").select(
        "embedding", "node", "copies", "points", "list", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        point, low, high = key
        group = group.sort_values("node").reset_index(drop=True)
        number = np.unique(np.concatenate(group["points"]), return_inverse=True)
        has = np.zeros((len(group), len(number[0])), np.float32)
        has[np.repeat(np.arange(len(group)), nearest), number[1]] = 1
        earlier = has[:, number[0] < point]
        unit = _unit(group["embedding"], dims)
        # Each pair counts in the list of the first point that it shares.
        linked = (has @ has.T >= shared) & (earlier @ earlier.T == 0) & (unit @ unit.T >= cosine)
        np.fill_diagonal(linked, False)
        if low != high:
            block = group["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        links = linked @ group["copies"].to_numpy()
        to = np.arange(len(group))
        for a, b in spanning_links(linked):
            to[a] = b
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node, "b": node[to], "links": links})[links > 0]

    found = stored(
        tasks.withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("list", "low", "high")
        .applyInPandas(compare, "a long, b long, links long"),
        "vector_links",
    )
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = component_labels(found.select("a", "b"))
    about = nodes.join(links, "node", "left").join(labels, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(about, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
