"""Joining documents whose sets of word shingles are alike.

Two sets with a Jaccard similarity of at least ``percent`` share tokens among their first
ones, in any common order: prefixes of ``n - ceil(percent * n) + m`` tokens have ``m`` in
common.  The longer a text, the more chance matches its prefix would bring, so ``m`` and
the prefix grow with the set, and two documents need as many matches as the smaller asks
for before their sets are compared.  Frequent tokens come last in the order; counts over
all documents tell which those are, which bears on the cost only, not on the links.

Documents with equal sets are one node.  Matches are counted by pair where few nodes share
a token.  The others meet in the group of the smallest such node, large groups in blocks,
and a task returns only as many links as it takes to connect what it found alike.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.components import ROWS, component_labels, spanning_links
from tradelens.llm.repeated_text import SYMBOL, U64, SpanHashes, word_bounds
from tradelens.llm.store import document_key, stored, text_slices

#: Frequent tokens that every task knows, 16 bytes each; more would only save work.
KNOWN_FREQUENT = 1 << 17
#: Set size for which one more match is asked.
SIZE_PER_MATCH = 50
#: Nodes that share a token and are still counted by pair.
FEW = 8
#: Shingles and nodes in a block of a group; two blocks meet in one task, which holds a
#: matrix of all their nodes.
BLOCK_SHINGLES, BLOCK_NODES = 400_000, 1000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; the whole
    sequence of a shorter text; nothing without words."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, U64)
    words = SpanHashes(SpanHashes(SYMBOL[data]).of(starts, ends))
    # np.unique would put all hashes into a hash table before it sorts them.
    hashes = np.sort(words.all_of(min(size, len(starts))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _node(shingles: np.ndarray) -> int | None:
    """A number that stands for the whole set: the sum of its hashes modulo 2**64."""
    return int(shingles.sum().view(np.int64)) if len(shingles) else None


def prefix(shingles: np.ndarray, percent: int, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The tokens under which a set is looked up: rare ones by hash, then frequent ones."""
    need = len(shingles) - -(-percent * len(shingles) // 100) + 1 + len(shingles) // SIZE_PER_MATCH
    if not len(frequent):
        return shingles[:need]
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
    ranks = np.where(frequent[at] == shingles, rank[at], 0)
    return shingles[np.argsort(ranks, kind="stable")[:need]]


def alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of at least ``percent``."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.int32)
    columns = int(column[-1]) + 1 if len(column) else 0
    step = min(1024, max(columns, 1))
    for low in range(0, columns, step):
        a, b = np.searchsorted(column, [low, low + step])
        holds = np.zeros((len(sets), step), np.float32)
        holds[row[a:b], column[a:b] - low] = 1
        np.add(both, holds @ holds.T, out=both, casting="unsafe")
    linked = np.empty(both.shape, bool)
    for low in range(0, len(sets), ROWS):  # a few rows at a time, as these numbers need much more room than the answer
        common = both[low : low + ROWS].astype(np.int64)
        linked[low : low + ROWS] = 100 * common >= percent * (sizes[low : low + ROWS, None] + sizes - common)
    return linked


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of ``docs`` (doc_id, text).

    Documents link if the Jaccard similarity of their shingles of ``size`` words is at least
    ``percent`` hundredths; component_id is the smallest doc_id that links lead to.  A null
    or empty text has no shingles and links with nothing; a row without an id goes by a hash
    of its text.  Copies of a row give copies of its result.
    """
    texts = docs.select(document_key().alias("doc_id"), "text")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            sets = [shingle_set(t, size) for t in batch["text"]]
            tokens, count = np.unique(np.concatenate(sets or [np.empty(0, U64)]), return_counts=True)
            often = count > max(4, len(sets) // 500)
            seen = list(zip(tokens[often].view(np.int64).tolist(), count[often].tolist(), strict=True))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "node": pd.array([_node(s) for s in sets], "Int64"),
                    "often": [seen if i == 0 else None for i in range(len(sets))],
                }
            )

    described = stored(
        texts.mapInPandas(describe, "doc_id long, n_shingles long, node long, often array<struct<token: long, count: long>>"),
        "document_sets",
    )
    counts = described.select(F.explode("often").alias("t")).groupBy("t.token").agg(F.sum("t.count").alias("n"))
    # Counts matter by power of two; the least power from which on there aren't too many is the cut.
    powers = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).toPandas()
    fits = powers["power"][powers["count"].cumsum() <= KNOWN_FREQUENT]
    top = counts.where(F.col("n") >= 2.0 ** int(fits.min() if len(fits) else 63)).toPandas()
    frequent = top["token"].to_numpy(np.int64).view(U64)
    by_hash = np.argsort(frequent)
    frequent, rank = frequent[by_hash], np.log2(top["n"].to_numpy(np.float64)[by_hash] + 1).astype(np.int64)
    known = docs.sparkSession.sparkContext.broadcast((frequent, rank))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()  # a task passes on each set once, however many copies it has
        for batch in text_slices(batches):
            sets = {_node(s): s for s in (shingle_set(t, size) for t in batch["text"]) if len(s)}
            sets = {node: s for node, s in sets.items() if node not in done}
            done |= sets.keys()
            tokens = [prefix(s, percent, *known.value) for s in sets.values()]
            if tokens:
                about = np.array([(node, len(s)) for node, s in sets.items()], np.int64).repeat([len(t) for t in tokens], axis=0)
                yield pd.DataFrame({"token": np.concatenate(tokens).view(np.int64), "node": about[:, 0], "n": about[:, 1]})

    # Most tokens belong to one node. They go no further than the one exchange that brings equal ones together.
    postings = texts.mapInPandas(look_up, "token long, node long, n int")
    met = Window.partitionBy("token")
    postings = postings.select("*", F.min("node").over(met).alias("one"), F.max("node").over(met).alias("other"))
    matches = stored(postings.where("one <> other").select("token", "node", "n").distinct(), "matches")
    # A partner has at least ``percent`` of a node's size, so fewer matches than it asks for are too few.
    asked = lambda n: F.floor(n / SIZE_PER_MATCH) + 1
    enough = matches.groupBy("node").agg(F.count("*").alias("found"), F.first("n").alias("n"))
    enough = enough.where(F.col("found") >= asked(F.ceil(F.col("n") * percent / 100))).select("node")
    matches = stored(matches.join(enough, "node"), "matches")
    groups = matches.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    # All partners of a node share at least ``needed`` tokens with it. So it can stay away from the
    # ``needed - 1`` most shared ones: of what two partners share, both still go to the least shared.
    needed = asked(F.ceil(F.col("n") * percent / 100))
    own_tokens = Window.partitionBy("node")
    place = F.row_number().over(own_tokens.orderBy(F.desc("nodes"), "token"))
    much_shared = F.count(F.when(F.col("nodes") > FEW, 1)).over(own_tokens)
    matches = matches.join(groups, "token").select(
        "token", "node", "n", "nodes", (place >= needed).alias("goes"), F.least(needed - 1, much_shared).alias("missed")
    )
    few = matches.where(F.col("nodes") <= FEW).groupBy("token")
    few = few.agg(F.sort_array(F.collect_list(F.struct("node", "n", "missed"))).alias("m"))
    pairs = F.transform("m", lambda a: F.transform(F.filter("m", lambda b: b["node"] > a["node"]), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    counted = few.select(F.explode(F.flatten(pairs)).alias("p")).groupBy("p.a", "p.b").count()
    # Partners that meet under no much shared token have all of those among the ones that one of them missed.
    close = counted.where(F.col("count") >= asked(F.least("a.n", "b.n")) - F.greatest("a.missed", "b.missed"))
    close = close.where(F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
    close = close.select(F.col("a.node").alias("host"), F.explode(F.array("a.node", "b.node")).alias("node"))
    going = matches.where((F.col("nodes") > FEW) & F.col("goes")).select("token", "node")
    hosts = going.groupBy("token").agg(F.min("node").alias("host"), F.max("node").alias("last")).where("host <> last")
    guests = going.join(hosts, "token").select("host", "node").union(close).distinct()

    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    sized = stored(guests.join(nodes, "node"), "sized_groups")
    wanted = F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_NODES))
    blocks = sized.groupBy("host").agg(wanted.cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A node of block i is in the tasks (i, j) for all j; a task holds two blocks at most.
    tasks = F.transform(every, lambda j: F.struct(F.col("host"), F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))
    seats = sized.join(blocks, "host").groupBy("doc_id", "node").agg(F.flatten(F.collect_list(tasks)).alias("tasks"))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            yield batch[["node", "tasks"]].assign(shingles=[shingle_set(t, size).tobytes() for t in batch["text"]])

    def compare(group: pa.Table) -> pa.Table:
        node, first = np.unique(group["node"].to_numpy(), return_index=True)
        shingles = group["shingles"]
        linked = alike([np.frombuffer(shingles[i].as_buffer(), U64) for i in first.tolist()], percent)
        a, b = np.array(spanning_links(linked), np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    seat = "array<struct<host: long, low: int, high: int>>"
    links = (
        texts.join(seats.hint("merge"), "doc_id")  # seats grow with the documents, so no task holds them all
        .mapInPandas(load, f"node long, tasks {seat}, shingles binary")
        .select("node", "shingles", F.explode("tasks").alias("task"))
        .select("node", "shingles", "task.*")
        .groupBy("host", "low", "high")
        .applyInArrow(compare, "a long, b long")  # most groups are pairs, for which data frames cost more than the comparison
    )
    labels = component_labels(links)
    placed = described.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(stored(smallest, "component_ids"), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates, once."""
    groups = near_duplicates(docs, size, percent)
    kept = stored(groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct(), "kept")
    return docs.join(kept, document_key() == kept["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
