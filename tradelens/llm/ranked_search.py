"""Ranked lexical search: the documents that match a set of queries best, exactly.

Queries and documents are each arranged in a tree whose nodes know the largest weight of
every term below them.  For a pair of nodes, the sum of products of those weights is a
bound on all scores between them.  Where it is below the weakest score that would still
enter one of the queries' results, the pair is left aside with everything under it.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.repeated_text import SYMBOL, U64, SpanHashes
from tradelens.llm.shingle_join import LOWER
from tradelens.llm.store import document_key, stored

#: Letters, digits and everything beyond ASCII belong to terms.
IN_TERM = np.zeros(256, bool)
IN_TERM[48:58] = IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = True
BREAK = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Bytes of text looked at together; longer texts are read in parts.
PIECE = 1 << 20
#: Characters of queries searched for at once; more take further passes over the documents.
QUERY_CHARS = 1 << 25
#: One document in so many is searched first, which tells how good a result has to be.
FIRST = 32
QUERY_LEAF, DOCUMENT_LEAF, BRANCHES = 8, 64, 8


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Parts of texts, each with its text's position, that together have about PIECE bytes;
    no term is parted."""
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "surrogatepass"), 0
        while at < len(data):
            end = BREAK.search(data, at + PIECE) if len(data) - at > PIECE else None
            part = data[at : end.start() if end else len(data)]
            at += len(part)
            owners.append(owner)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def term_hashes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Position of the text and hash of each term, A-Z in lower case, in runs of bounded size."""
    for owners, parts in _pieces(texts):
        data = LOWER[np.frombuffer(b" ".join([*parts, b""]), np.uint8)]
        edges = np.diff(IN_TERM[data].view(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        bounds = np.cumsum([len(p) + 1 for p in parts])
        yield np.array(owners)[np.searchsorted(bounds, starts, "right")], SpanHashes(SYMBOL[data]).of(starts, ends)


def count_terms(texts: list[str | None], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All terms of each text; and text, place in the sorted ``vocabulary`` and number of
    occurrences of those that stand there, ordered by text."""
    n, keys, counts = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for owner, hashed in term_hashes(texts):
        n += np.bincount(owner, minlength=len(texts))
        if len(vocabulary):
            place = np.minimum(np.searchsorted(vocabulary, hashed), len(vocabulary) - 1)
            known = vocabulary[place] == hashed
            key, count = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            keys.append(key)
            counts.append(count)
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    count = np.zeros(len(key), np.int64)
    np.add.at(count, at, np.concatenate(counts))
    return n, key // max(len(vocabulary), 1), key % max(len(vocabulary), 1), count


class Node:
    """Part ``low`` to ``high`` of an ordered set of term vectors, and the largest weight that
    each term has there."""

    def __init__(self, low: int, high: int, terms: np.ndarray, weights: np.ndarray, parts: "list[Node]"):
        self.low, self.high, self.parts = low, high, parts
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.flatnonzero(np.diff(terms, prepend=-1))
        self.terms = terms[first]
        self.peaks = np.maximum.reduceat(weights[order], first) if len(first) else weights

    def bound(self, other: "Node") -> int:
        """No vector here has a larger product with one of the ``other`` node."""
        at = np.minimum(np.searchsorted(other.terms, self.terms), len(other.terms) - 1)
        return int((self.peaks * other.peaks[at])[other.terms[at] == self.terms].sum())


class Vectors:
    """Sparse vectors of positive weights in an order that puts similar ones side by side, and
    the tree over them.  ``row`` ascends and leaves out none."""

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, value: np.ndarray, leaf: int):
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        # The term that can bring a vector most leads in the order.
        heaviest = np.lexsort((-weight * value, row))[starts]
        order = np.lexsort((-weight[heaviest], term[heaviest]))
        size = np.diff(np.append(starts, len(row)))[order]
        self.order, self.starts = order, np.concatenate([[0], np.cumsum(size)])
        entry = np.repeat(starts[order] - self.starts[:-1], size) + np.arange(len(row))
        self.term, self.weight = term[entry], weight[entry]
        nodes = [self._node(low, min(low + leaf, len(order)), []) for low in range(0, len(order), leaf)]
        while len(nodes) > BRANCHES:
            nodes = [self._node(p[0].low, p[-1].high, p) for p in (nodes[i : i + BRANCHES] for i in range(0, len(nodes), BRANCHES))]
        self.tops = nodes

    def _node(self, low: int, high: int, parts: list[Node]) -> Node:
        if parts:
            return Node(low, high, np.concatenate([p.terms for p in parts]), np.concatenate([p.peaks for p in parts]), parts)
        inside = slice(self.starts[low], self.starts[high])
        return Node(low, high, self.term[inside], self.weight[inside], parts)


class Search:
    """The ``k`` best documents so far of each query, equal scores by ascending id."""

    def __init__(self, queries: Vectors, k: int, floor: np.ndarray):
        self.queries, self.k = queries, k
        #: Score that a document needs at least, by place in the tree's order.
        self.weakest = np.maximum(floor[queries.order], 1)
        self.best = [np.empty((2, 0), np.int64) for _ in queries.order]

    def add(self, documents: Vectors, ids: np.ndarray) -> None:
        """Look through more documents; ``ids`` are in the tree's order."""
        for queries in self.queries.tops:
            self._meet(queries, documents.tops, documents, ids)

    def _meet(self, queries: Node, nodes: list[Node], documents: Vectors, ids: np.ndarray) -> None:
        # The most promising part comes first, since it raises the weakest scores for the others.
        for bound, _, node in sorted(((queries.bound(n), i, n) for i, n in enumerate(nodes)), key=lambda b: (-b[0], b[1])):
            if bound < self.weakest[queries.low : queries.high].min():
                break
            if queries.parts:
                for part in queries.parts:
                    self._meet(part, [node], documents, ids)
            elif node.parts:
                self._meet(queries, node.parts, documents, ids)
            else:
                self._score(queries, node, documents, ids)

    def _score(self, queries: Node, node: Node, documents: Vectors, ids: np.ndarray) -> None:
        starts = documents.starts[node.low : node.high + 1]
        term, weight = documents.term[starts[0] : starts[-1]], documents.weight[starts[0] : starts[-1]]
        at = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
        weight = np.where(queries.terms[at] == term, weight, 0)
        for query in range(queries.low, queries.high):
            own = slice(self.queries.starts[query], self.queries.starts[query + 1])
            asked = np.zeros(len(queries.terms), np.int64)
            asked[np.searchsorted(queries.terms, self.queries.term[own])] = self.queries.weight[own]
            scores = np.add.reduceat(asked[at] * weight, starts[:-1] - starts[0])
            good = np.flatnonzero(scores >= self.weakest[query])
            if len(good):
                found = np.hstack([self.best[query], np.stack([scores[good], ids[node.low + good]])])
                found = found[:, np.lexsort((found[1], -found[0]))[: self.k]]
                self.best[query] = found
                if found.shape[1] == self.k:
                    self.weakest[query] = max(self.weakest[query], found[0, -1])

    def results(self) -> pd.DataFrame:
        owner = np.repeat(self.queries.order, [b.shape[1] for b in self.best])
        score, doc = np.hstack([np.empty((2, 0), np.int64), *self.best])
        return pd.DataFrame({"query": owner, "doc_id": doc, "score": score})


def _search_block(texts: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """item_id, rank, doc_id and score for some ``queries`` (item_id, text)."""
    spark = texts.sparkSession
    vocabulary = np.unique(np.concatenate([np.empty(0, U64), *(hashed for _, hashed in term_hashes(list(queries["text"])))]))
    _, asking, asked, often = count_terms(list(queries["text"]), vocabulary)
    words = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, row, term, tf = count_terms(list(batch["text"]), words.value)
            cut = np.searchsorted(row, np.arange(1, len(batch)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": n, "terms": np.split(term, cut), "tf": np.split(tf, cut)})[n > 0]

    counted = stored(texts.mapInPandas(count, "doc_id long, n long, terms array<int>, tf array<int>"), "query_terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row per query term
    holders[held["term"].to_numpy(np.int64)] = held["count"]
    worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    counts_for = worth[asked] > 0
    asking, asked, often = asking[counts_for], asked[counts_for], often[counts_for]
    owners, row = np.unique(asking, return_inverse=True)

    def search(part: DataFrame, floor: np.ndarray) -> DataFrame:
        known = spark.sparkContext.broadcast((row, asked, worth[asked] * often, worth, floor))

        def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            row, asked, weight, worth, floor = known.value
            found = Search(Vectors(row, asked, weight, np.ones_like(weight), QUERY_LEAF), k, floor)
            for batch in batches:
                batch = batch[batch["terms"].str.len() > 0]
                if len(batch):
                    size = batch["terms"].str.len().to_numpy()
                    term, tf = (np.concatenate(list(batch[c])).astype(np.int64) for c in ("terms", "tf"))
                    norm = 75 + 25 * batch["n"].to_numpy() * n_docs // n_terms
                    weight = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(norm, size))
                    documents = Vectors(np.repeat(np.arange(len(batch)), size), term, weight, worth[term], DOCUMENT_LEAF)
                    found.add(documents, batch["doc_id"].to_numpy()[documents.order])
            yield found.results()

        return part.mapInPandas(look, "query int, doc_id long, score long")

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    share = F.pmod(F.xxhash64("doc_id", "n"), F.lit(FIRST))
    if not len(owners):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    first = stored(best(search(counted.where(share == 0), np.zeros(len(owners), np.int64))), "first_results")
    floor = np.zeros(len(owners), np.int64)
    weakest = first.where(F.col("rank") == k).toPandas()  # a row per query at most
    floor[weakest["query"].to_numpy(np.int64)] = weakest["score"]
    rest = search(counted.where(share > 0), floor)
    ids = [None if pd.isna(i) else int(i) for i in queries["item_id"].iloc[owners]]
    items = spark.createDataFrame(list(enumerate(ids)), "query int, item_id long")
    return best(first.drop("rank").union(rest)).join(items, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` documents of ``docs`` (doc_id, text) that
    match each of ``items`` (item_id, text) best.

    Rare terms count more, repeated ones less each time, and long documents are discounted;
    all in whole numbers, so that results don't depend on the order of sums.  Equal scores
    rank by ascending doc_id, and documents without a common term aren't returned.  Null and
    empty texts match nothing.  Repeated items are searched once; repeated documents take a
    rank each.  A document without an id goes by a hash of its text.
    """
    texts = docs.select(document_key().alias("doc_id"), "text")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // QUERY_CHARS) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(texts, asked.where(block == i).orderBy("item_id", "text").toPandas(), k) for i in range(blocks)]
    return reduce(DataFrame.union, found)
