"""Toxicity scores from a learned lexicon, also for misspelled terms.

Terms are learned from labelled documents.  A Levenshtein automaton for one edit runs over
the lexicon's trie; both are compiled into one table, by which all words of many texts
advance together, a character at a time.  Hits inside quotation marks count less.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.scoring import apply_logistic, fit_logistic
from tradelens.llm.store import likely_among, stored, text_slices

EXACT, MISSPELLED, QUOTED = 1.0, 0.7, 0.3
QUOTES = "\"“”«»„"
#: Words to both sides of a term that are searched for quotation marks.
CONTEXT = 12
#: Characters that go through the automaton at once.
CHUNK = 2_000_000
#: A word in such a share of the texts is common.
COMMON = 0.001
#: Terms of a lexicon, which every task holds.
MOST_TERMS = 200
WORD = re.compile(r"(?:[^\W_]|@)+")
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Lexicon:
    """Automaton over character classes: 0 parts words, 1 is any letter not in a term.

    ``step[state, class]`` leads on; state 0 is dead.  ``whole`` and ``begun`` hold what a
    word is worth that ends in a state or has come through it.
    """

    classes: np.ndarray
    step: np.ndarray
    whole: np.ndarray
    begun: np.ndarray

    @classmethod
    def of(cls, terms: list[str], ordinary: Iterable[str] = ()) -> "Lexicon":
        """``terms`` are words, or beginnings of words marked by a final ``*``.

        Whole words of five letters and more also match with one letter wrong, missing or
        too many, or two neighbours swapped, unless that makes one of the ``ordinary`` words.
        """
        ordinary = list(ordinary)
        letters = sorted(set("".join([*terms, *ordinary])) - {"*"})
        classes = np.array([int(chr(i).isalnum()) for i in range(max([1 << 16, *(ord(c) + 2 for c in letters)]))], np.int32)
        classes[ord("@")], classes[-1] = 1, 0
        classes[[ord(c) for c in letters]] = np.arange(len(letters)) + 2
        # Trie: children by letter, and per node whether a word or beginning ends there.
        trie: list[dict[str, int]] = [{}]
        ends, loose = {}, set()
        for term in terms:
            node, bare = 0, term.rstrip("*")
            for c in bare:
                node = trie[node].setdefault(c, len(trie))
                if node == len(trie):
                    trie.append({})
                if bare == term and len(bare) >= 5:
                    loose.add(node)
            ends[node] = min(ends.get(node, "~"), "*" if bare != term else "=")

        known = set()
        for word in ordinary:
            node = 0
            for c in word:
                node = trie[node].setdefault(c, len(trie))
                if node == len(trie):
                    trie.append({})
            known.add(node)

        # Places are a node and the edits made: 0, 1, or the letter that must follow to complete a swap.
        def closed(places: set) -> frozenset:
            """Adds the places reached by leaving out a letter."""
            return frozenset(places | {(n, 1) for node, edits in places if not edits for n in trie[node].values() if n in loose})

        def value(places: frozenset, kind: str) -> float:
            slips = not any(n in known and e == 0 for n, e in places)
            return max(
                (MISSPELLED if e else EXACT for n, e in places if ends.get(n) == kind and (e == 0 or (e == 1 and n in loose and slips))), default=0.0
            )

        def follow(places: frozenset, letter: str | None) -> frozenset:
            """The places after one more letter; None is any that no place waits for."""
            reached = set()
            for node, edits in places:
                if isinstance(edits, str):
                    if letter == edits:
                        reached.add((node, 1))
                    continue
                if letter in trie[node] and (not edits or trie[node][letter] in loose):
                    reached.add((trie[node][letter], edits))
                if not edits and (not node or node in loose):  # a wrong letter, one too many, or the next one first
                    ahead = {c: n for c, n in trie[node].items() if n in loose}
                    reached |= {(n, 1) for n in ahead.values()} | {(node, 1)}
                    reached |= {(trie[n][letter], c) for c, n in ahead.items() if trie[n].get(letter) in loose}
            return closed(reached)

        def awaited(places: frozenset) -> set[str]:
            """Letters after which the places differ from those after any other."""
            nodes = {node for node, edits in places if not isinstance(edits, str)}
            nodes |= {n for node, edits in places if not edits for n in trie[node].values()}
            return {e for _, e in places if isinstance(e, str)}.union(*(trie[n] for n in nodes))

        start = closed({(0, 0)})
        number, queue, step = {frozenset(): 0, start: 1}, [frozenset(), start], []
        column = {c: i + 2 for i, c in enumerate(letters)}
        for places in queue:
            row = np.zeros(len(letters) + 2, np.int32)
            for letter in (None, *sorted(awaited(places))):
                reached = follow(places, letter)
                if reached not in number:
                    number[reached] = len(number)
                    queue.append(reached)
                if letter is None:
                    row[1:] = number[reached]
                else:
                    row[column[letter]] = number[reached]
            step.append(row)
        whole = np.array([value(p, "=") for p in queue], np.float32)
        begun = np.array([value(p, "*") for p in queue], np.float32)
        return cls(classes, np.stack(step), np.maximum(whole, begun), begun)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Per text the sum of what its words are worth, and the number of terms met."""
        flat = np.frombuffer("\n".join(texts).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        if sum(map(len, texts)) + len(texts) - 1 != len(flat):  # lower case can be longer
            lowered = [t.lower() for t in texts]
            bounds = np.cumsum([len(t) + 1 for t in lowered])
        else:
            bounds = np.cumsum([len(t) + 1 for t in texts])
        kinds = self.classes[np.minimum(flat, len(self.classes) - 1)]
        inside = np.zeros(len(kinds) + 2, np.int8)
        inside[1:-1] = kinds > 0
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        worth = np.zeros(len(starts), np.float32)
        word, at, state = np.arange(len(starts)), starts, np.ones(len(starts), np.int32)
        while len(word):
            state = self.step[state, kinds[at]]
            at = at + 1
            worth[word] = np.maximum(worth[word], self.begun[state])
            done = at == ends[word]
            worth[word[done]] = np.maximum(worth[word[done]], self.whole[state[done]])
            on = ~done & (state > 0)
            word, at, state = word[on], at[on], state[on]
        hits = np.flatnonzero(worth)
        text = np.searchsorted(bounds, starts[hits], side="right")
        marks = np.concatenate([[0], np.cumsum(np.isin(flat, [ord(c) for c in QUOTES]))])
        first = np.concatenate([[0], bounds])[text]
        before = np.maximum(starts[np.maximum(hits - CONTEXT, 0)], first)
        after = np.minimum(ends[np.minimum(hits + CONTEXT, len(ends) - 1)], bounds[text] - 1)
        quoted = (marks[starts[hits]] > marks[before]) & (marks[after] > marks[ends[hits]])
        quoted &= (marks[starts[hits]] - marks[first]) % 2 == 1
        value = worth[hits] * np.where(quoted, QUOTED, 1.0)
        return np.stack([np.bincount(text, value, len(texts)), np.bincount(text, minlength=len(texts))], axis=1)

    def worth(self, text: pd.Series) -> np.ndarray:
        """What the words of each text are worth together; null counts as empty."""
        texts = text.fillna("").tolist()
        if not texts:
            return np.zeros(0)
        part = np.cumsum([len(t) + 1 for t in texts]) // CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        return np.concatenate([self.evidence(texts[a:b])[:, 0] for a, b in zip(cuts, cuts[1:], strict=False)])


def features(worth: np.ndarray) -> np.ndarray:
    """Worths of texts on a scale for the final regression: one term decides, misspelled or
    not, unless it is quoted; further ones add to it."""
    return np.stack([np.log1p(np.maximum(worth - EXACT, 0)), np.minimum(worth / MISSPELLED, 1)], axis=1)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    beta: np.ndarray

    def score(self, text: pd.Series) -> pd.Series:
        return pd.Series(apply_logistic(features(self.lexicon.worth(text)), self.beta), dtype="float64")


def text_terms(text: str | None) -> list[str]:
    """Distinct words of a text in lower case, and their beginnings of three letters and more."""
    runs = set(LETTERS.findall((text or "").lower()))
    odd = {w for w in runs if not w.isalpha()}  # with such as ² or ½
    words = (runs - odd).union(*("".join(c if c.isalpha() else " " for c in w).split() for w in odd))
    return list({w for w in words if 3 <= len(w) <= 40} | {w[:n] + "*" for w in words for n in range(3, min(len(w), 10))})


def learn_terms(labelled: DataFrame, least: int = 3) -> list[str]:
    """Terms that tell the toxic texts of ``labelled`` (key, text, toxic) from the others.

    Candidates stand in ``least`` toxic texts and hardly elsewhere.  One after the other
    the term that explains most of the toxic texts left is taken, so that words which some
    toxic texts share by chance don't get in.  Other terms follow if they are at least a
    tenth as frequent as the first and no variants of what is there.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            told, bad = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                terms = text_terms(text)
                told.update(terms)
                if toxic:
                    bad.update(terms)
            yield pd.DataFrame({"term": list(told), "n": list(told.values()), "bad": [bad[t] for t in told]})

    def hold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            yield pd.DataFrame({"key": batch["key"], "terms": [text_terms(t) for t in batch["text"]]})

    counted = labelled.mapInPandas(count, "term string, n long, bad long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    candidates = stored(counted.where((F.col("bad") >= least) & (F.col("bad") >= 0.9 * F.col("n"))).select("term", "bad"), "candidates")
    held = labelled.where("toxic = 1").mapInPandas(hold, "key long, terms array<string>").select("key", F.explode("terms").alias("term"))
    left = stored(held.join(candidates.select("term"), "term").distinct(), "held_terms")
    whole = ~F.col("term").endswith("*")
    taken: list[tuple] = []
    while True:
        # Of terms that explain as much, the whole word, then the longest beginning.
        counts = left.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= least)
        counts = counts.select("term", F.struct("n", whole.alias("whole"), F.length("term").alias("size"), "term").alias("rank"))
        # A term that comes first in all texts that hold it will be taken as it stands, whatever is taken before.
        first = left.join(counts, "term").groupBy("key").agg(F.max("rank").alias("rank")).groupBy("rank").agg(F.count("*").alias("texts"))
        first = stored(first.where(F.col("texts") == F.col("rank.n")).select("rank.*"), "taken_terms")
        best = first.orderBy(F.desc("n"), F.desc("whole"), F.desc("size"), F.desc("term")).limit(MOST_TERMS).collect()
        if not best:
            break
        taken = sorted([*taken, *map(tuple, best)], reverse=True)[:MOST_TERMS]
        if len(taken) == MOST_TERMS:  # rarer ones come too late
            least = taken[-1][0]
        explained = left.join(first.select("term"), "term").select("key").distinct()
        left = stored(left.join(explained, "key", "left_anti"), "held_terms")
    chosen = [term for *_, term in taken]
    if not chosen or len(chosen) == MOST_TERMS:
        return chosen
    related = lambda a, b: a.rstrip("*").startswith(b.rstrip("*")) or b.rstrip("*").startswith(a.rstrip("*"))
    often = candidates.where(F.col("bad") >= max(least, 0.1 * taken[0][0]))
    for row in often.orderBy(F.desc("bad"), whole.desc(), F.desc(F.length("term")), "term").toLocalIterator():
        if len(chosen) == MOST_TERMS:
            break
        if not any(related(row["term"], other) for other in chosen):
            chosen.append(row["term"])
    return chosen


def ordinary_words(docs: DataFrame, labelled: DataFrame, lexicon: Lexicon) -> list[str]:
    """Words that look like misspelled terms but aren't: they stand in texts of ``labelled``
    (text, toxic) that aren't toxic, or are common in ``docs`` (text) where no label tells."""

    def slips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            held = [set(WORD.findall((t or "").lower())) for t in batch["text"]]
            distinct = sorted(set().union(*held))
            worth = lexicon.evidence(distinct)[:, 0] if distinct else np.empty(0)
            near = {w for w, v in zip(distinct, worth, strict=True) if 0 < v < EXACT}
            found = [(w, t) for words, t in zip(held, batch["toxic"].astype("Int64"), strict=True) for w in words & near]
            if found:
                yield pd.DataFrame({"word": [w for w, _ in found], "toxic": pd.array([t for _, t in found], "Int64")})

    near = lambda texts: texts.mapInPandas(slips, "word string, toxic int").groupBy("word")
    told = near(labelled.select("text", "toxic")).agg(F.count("*").alias("told"), F.sum("toxic").alias("bad"))
    everywhere = near(docs.select("text", F.lit(None).cast("int").alias("toxic"))).agg(F.count("*").alias("n"))
    often = max(3, COMMON * docs.count())
    ordinary = everywhere.join(told, "word", "left").where((F.col("bad") < 0.9 * F.col("told")) | (F.col("told").isNull() & (F.col("n") >= often)))
    return sorted(r["word"] for r in ordinary.select("word").collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of all rows of ``labels`` (doc_id, toxic); all of ``docs`` tell
    which words are common.  A text labelled both ways counts as toxic."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("key")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = likely_among(docs.select("doc_id", "text"), "doc_id", known.select("key"))
    # Labels grow with the documents, so no task holds all of them.
    labelled = stored(texts.join(known.hint("merge"), F.col("doc_id") == F.col("key")).select("key", "text", "toxic"), "labelled_texts")
    terms = learn_terms(labelled)
    lexicon = Lexicon.of(terms)
    if terms:
        lexicon = Lexicon.of(terms, ordinary_words(docs, labelled, lexicon))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "worth": lexicon.worth(batch["text"]).round(2)})

    # Worths are sums of a few fixed values, so there are few different ones.
    seen = labelled.mapInPandas(evidence, "toxic int, worth double").groupBy("toxic", "worth").count().toPandas()
    if not len(seen):  # nothing is known to be toxic
        return ToxicityModel(lexicon, np.array([0.0, 0.0, -10.0]))
    toxic, texts = seen["toxic"].to_numpy(np.float64), seen["count"].to_numpy(np.float64)
    return ToxicityModel(lexicon, fit_logistic(features(seen["worth"].to_numpy()), toxic, texts))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of learning: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs`` (doc_id, text).

    Only labels of documents that aren't held out are learned from.  Null and empty texts
    have no terms and get the lowest score.
    """
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), F.pandas_udf(model.score, "double")(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
