"""Mixing sources to target weights.

Tokens are summed per source, each source gets a share of the wanted total by its
weight, and a document is repeated ``floor(rate)`` times plus one more copy with the
probability of the remaining fraction, drawn from a seeded hash of its id.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.store import document_key, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeat: float = 2
) -> DataFrame:
    """How much each source gives to the mix: source, source_size, target, rate.

    ``sizes`` has a row (source, size) per document.  Sources in code-point order, null
    last, take the weights in turn, again and again.  Together the targets reach ``share``
    times all sizes; none exceeds ``max_repeat`` times its source's size, and what a
    source can't take goes to the others by weight.  A source without words gets 0.

    The fair level is the largest of "what is left after the sources that fill up
    earlier, over the weight that is left", so one ordered pass over the sources (one row
    each, summed beforehand) finds it without rounds of resharing.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    cap = F.col("source_size") * F.lit(float(max_repeat))
    fills_up = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fills_up.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levelled = weighted.withColumn("level", F.max(left / weight_left).over(whole))
    target = F.least(cap, F.col("weight") * F.col("level"))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(F.lit(0.0))
    return levelled.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def copies(rate: Column, key: Column, seed: int = 17) -> Column:
    """``floor(rate)`` copies and one more with probability ``rate - floor(rate)``.

    The draw depends on the seed and the key alone, so reruns agree.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(docs: DataFrame, targets: DataFrame, key: Column, seed: int = 17) -> DataFrame:
    """``docs`` with the columns of ``targets`` prefixed ``__mix_``, and ``__mix_copies``.

    ``targets`` has a row per source.  Read from storage, its size in bytes is known, so
    Spark sends it to every task if small and splits the large sources if not.
    """
    t = targets.select(*[F.col(c).alias(f"__mix_{c}") for c in targets.columns])
    joined = docs.join(t, docs["source"].eqNullSafe(t["__mix_source"]), "left")
    return joined.withColumn("__mix_copies", copies(F.col("__mix_rate"), key, seed))


def mix_sources(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source and any more columns), each
    as often as the mix takes it.  Repeated rows draw alike; texts that are null or empty
    have size 0 and follow their source's rate.  An empty table gives an empty table.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    rates = stored(source_targets(sizes, **targets), "source_targets")
    taken = with_copies(docs, rates, document_key(), seed).where("__mix_copies > 0")
    repeated = taken.withColumn("__mix_copy", F.explode(F.sequence(F.lit(1), F.col("__mix_copies"))))
    return repeated.select(*[repeated[c] for c in docs.columns])


def mixed_sizes(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken.

    The texts are read once, for their sizes.
    """
    sizes = stored(
        docs.select("doc_id", "source", document_key().alias("key"), word_count(F.col("text")).alias("size")),
        "document_sizes",
    )
    rates = stored(source_targets(sizes, **targets), "source_targets")
    return with_copies(sizes, rates, F.col("key"), seed).select(
        "doc_id",
        "size",
        F.col("__mix_source_size").alias("source_size"),
        F.col("__mix_target").alias("target"),
        (F.col("size") * F.col("__mix_copies")).cast("long").alias("taken"),
    )
