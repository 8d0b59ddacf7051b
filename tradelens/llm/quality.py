"""A text-quality classifier that needs no labels.

Several rough rules vote on each document; they overlap and err.  Expectation-maximisation
over the counts of vote patterns estimates how far each rule can be trusted, and with that
how likely each document is to be bad.  These posterior labels train a linear scorer on
hashed word shapes, which also judges texts on which the rules are silent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.repeated_text import SYMBOL, SpanHashes
from tradelens.llm.scoring import apply_logistic, fit_logistic
from tradelens.llm.store import document_key, least_hashes, stored, text_slices

#: What the rules measure, with the rates up to which they vote good and from which bad.
RULES = {
    "symbols": (0.02, 0.10),  # characters that are neither letters, digits nor punctuation
    "shouting": (0.15, 0.60),  # letters in upper case
    "noisy_ends": (0.02, 0.20),  # words that end in two marks or more
    "stutter": (0.05, 0.25),  # words equal to the one before
    "loops": (0.20, 0.60),  # runs of eight words that the text has already had
    "lone_marks": (0.03, 0.20),  # words without letters and digits
}
SPACE, LOWER, UPPER, DIGIT, MARK, SIGN = range(6)
KINDS = np.full(256, SIGN, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE
KINDS[97:123], KINDS[65:91], KINDS[48:58], KINDS[128:] = LOWER, UPPER, DIGIT, LOWER
KINDS[[ord(c) for c in ".,;:!?'\"()-"]] = MARK
BUCKETS = 128
#: Texts whose features are held at a time.
TEXTS = 500


def describe_text(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The rates that the rules judge, and shares of word shapes by hash bucket.

    The shape of a word is its sequence of kinds of characters, each run taken once.
    Texts without words have only zeros.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kinds = KINDS[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kinds != SPACE
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    n = len(starts)
    if not n:
        return np.zeros(len(RULES)), np.zeros(BUCKETS, np.float32)
    count = np.bincount(kinds, minlength=6)
    words = SpanHashes(SYMBOL[data]).of(starts, ends)
    odd = kinds >= MARK
    sane = np.concatenate([[0], np.cumsum(~odd & (kinds != SPACE))])
    loops = 0.0
    if n >= 16:
        runs = SpanHashes(words).all_of(8)
        loops = 1 - len(np.unique(runs)) / len(runs)
    rates = np.array(
        [
            count[SIGN] / (len(data) - count[SPACE]),
            count[UPPER] / max(count[UPPER] + count[LOWER], 1),
            (odd[ends - 1] & odd[np.maximum(ends - 2, starts)] & (ends - starts > 1)).mean(),
            (words[1:] == words[:-1]).sum() / n,
            loops,
            (sane[ends] == sane[starts]).mean(),
        ]
    )
    turns = np.flatnonzero(np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    shape = SpanHashes(SYMBOL[kinds[turns]])
    hashed = shape.of(np.searchsorted(turns, starts), np.searchsorted(turns, ends))
    return rates, (np.bincount((hashed % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS) / n).astype(np.float32)


def votes(rates: np.ndarray) -> np.ndarray:
    """Per rule 0 for good, 1 for no opinion, 2 for bad."""
    good, bad = np.array(list(RULES.values())).T
    return np.where(rates <= good, 0, np.where(rates >= bad, 2, 1))


def label_patterns(patterns: np.ndarray, count: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a document with each vote pattern is to be bad.

    Expectation-maximisation for two classes in which the rules vote independently.  It
    starts from the share of bad votes, so the class of the bad votes stays the bad one.
    """
    cast = np.stack([patterns == v for v in range(3)], axis=2).astype(np.float64)
    said = (patterns != 1).sum(axis=1)
    bad = np.clip((patterns == 2).sum(axis=1) / np.maximum(said, 1) * 2, 0.02, 0.98)
    for _ in range(rounds):
        likely = []
        for belief in (bad, 1 - bad):
            mass = (count * belief) @ cast.reshape(len(cast), -1)
            table = mass.reshape(cast.shape[1:]) + 0.5
            table /= table.sum(axis=1, keepdims=True)
            share = ((count * belief).sum() + 1) / (count.sum() + 2)
            likely.append(np.log(share) + np.einsum("prv,rv->p", cast, np.log(table)))
        bad = 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -40, 40)))
    return bad


@dataclass
class QualityModel:
    """Coefficients over rates and word shapes; scores are probabilities of good text."""

    beta: np.ndarray

    def score(self, text: pd.Series) -> pd.Series:
        if not len(text):
            return pd.Series([], dtype="float64")
        parts = (text.iloc[i : i + TEXTS] for i in range(0, len(text), TEXTS))
        return pd.Series(np.concatenate([apply_logistic(np.array([np.concatenate(describe_text(t)) for t in p]), self.beta) for p in parts]))


def fit_quality(docs: DataFrame, sample: int = 8000) -> QualityModel:
    """Learn from the texts of ``docs``: rule votes of all documents, and for the linear
    scorer those ``sample`` documents whose ids have the smallest hashes."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            rates, shapes = zip(*map(describe_text, batch["text"]), strict=True)
            pattern = ["".join(map(str, votes(r))) for r in rates]
            features = [np.concatenate(f) for f in zip(rates, shapes, strict=True)]
            yield pd.DataFrame({"key": batch["key"], "pattern": pattern, "features": features})

    described = stored(
        docs.select(document_key().alias("key"), "text").mapInPandas(describe, "key long, pattern string, features array<float>"),
        "text_descriptions",
    )
    counted = described.groupBy("pattern").count().toPandas()  # at most 3 ** len(RULES) rows
    chosen = least_hashes(described, sample, "key").toPandas()
    if not len(chosen):
        return QualityModel(np.zeros(len(RULES) + BUCKETS + 1))
    patterns = np.array([[int(v) for v in p] for p in counted["pattern"]])
    bad = dict(zip(counted["pattern"], label_patterns(patterns, counted["count"].to_numpy(np.float64)), strict=True))
    return QualityModel(fit_logistic(np.stack(chosen["features"]), 1 - chosen["pattern"].map(bad).to_numpy()))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 (bad) to 1; texts that are null or empty get
    the score of a text without any features."""
    return docs.withColumn("quality_score", F.pandas_udf(model.score, "double")(docs["text"]))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    model = fit_quality(docs)
    return docs.where(F.pandas_udf(model.score, "double")(docs["text"]) >= threshold)
