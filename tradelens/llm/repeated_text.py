"""Removing passages that stand more than once in a corpus.

A passage is repeated if its first ``length`` symbols (bytes or words) also start
elsewhere: the suffixes that begin there agree to that depth.  Sorting suffixes through
that depth, most significant digits first, groups them; groups of one are dropped after
each pass, and what is still grouped at full depth is exactly the repeated windows.

To pass on far fewer rows than there are suffixes, neighbouring windows travel together:

- Anchors are the spans with the smallest hash in some window.  They depend on the
  window's content alone, so equal windows have equal anchors at equal places.
- All windows around an anchor share the anchor's span, the first digit.  If nothing else
  has that span, none of them is repeated; if something else has the whole stretch that
  they cover, all of them are.
- Only what is neither is cut into smaller blocks of windows, which share longer spans,
  and in the last pass into single windows.  Stretches that are alike send one delegate,
  and a window goes with the first of its anchors.
"""

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.store import document_key, stored, text_slices

U64 = np.uint64
UNITS = "doc_id long, zone int, at int, low int, near int, far int, core long, stretch long"
PLACE = ["doc_id", "zone", "at", "low", "near", "far"]
ZONES = "doc_id long, zone int, size int, symbols binary, places array<struct<at: int, low: int, near: int, far: int>>"
SYMBOL = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Powers that a worker keeps; those for longer texts are made when needed.
TABLE = 1 << 17


@cache
def _table(base: int) -> np.ndarray:
    """The first TABLE powers of ``base`` modulo 2**64."""
    return np.multiply.accumulate(np.concatenate([[U64(1)], np.full(TABLE - 1, base, U64)]))


def _powers(base: int, exponents: np.ndarray | int) -> np.ndarray:
    """``base`` to the power of each exponent, or of all below a number."""
    table = _table(base)
    most = exponents if isinstance(exponents, int) else int(exponents.max(initial=0)) + 1
    if most <= TABLE:
        return table[exponents] if isinstance(exponents, np.ndarray) else table[:most]
    far = np.array([pow(base, i * TABLE, 1 << 64) for i in range(-(-most // TABLE))], U64)
    if isinstance(exponents, np.ndarray):
        return table[exponents % TABLE] * far[exponents // TABLE]
    return np.multiply.outer(far, table).ravel()[:most]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: Shares of the documents with a common passage that are looked at apart.
SHARES = 32


class SpanHashes:
    """Hashes of any spans of a symbol array, equal for equal content."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, U64)
        np.cumsum(symbols * _powers(BASE, len(symbols)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _powers(INVERSE, start))

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the spans of ``size`` symbols at every start."""
        return _mixed((self.sums[size:] - self.sums[:-size]) * _powers(INVERSE, max(len(self.sums) - size, 0)))


def _extremes(values: np.ndarray, width: int, pick: np.ufunc, pad: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours, in constant time each."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, pad, U64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    back = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


def find_anchors(hashes: SpanHashes, size: int, length: int, width: int) -> np.ndarray:
    """Starts of the spans that are the smallest in some window of ``length`` symbols.

    A window holds ``width`` spans.  Of the minima of all windows around a span, the
    largest equals the span's own hash exactly if it is the smallest in one of them.
    ``near`` and ``far`` tell how far before an anchor the windows begin whose first
    smallest span it is.  Rows of the result are at, low (0), near and far.
    """
    spans = hashes.all_of(length - width + 1)
    smallest = _extremes(spans, width, np.minimum, (1 << 64) - 1)
    around = np.zeros(len(smallest) + 2 * (width - 1), U64)
    around[width - 1 : width - 1 + len(smallest)] = smallest
    at = np.flatnonzero(_extremes(around, width, np.maximum, 0) == spans)
    value = spans[at]
    first, last = np.maximum(at - width + 1, 0), np.minimum(at, size - length)
    for k in range(1, len(at)):
        close = at[k:] - at[:-k] < width
        if not close.any():
            break
        before, after = close & (value[:-k] <= value[k:]), close & (value[k:] < value[:-k])
        first[k:] = np.where(before, np.maximum(first[k:], at[:-k] + 1), first[k:])
        last[:-k] = np.where(after, np.minimum(last[:-k], at[k:] - width), last[:-k])
    return np.stack([at, np.zeros_like(at), at - last, at - first])[:, first <= last]


def block_keys(
    hashes: SpanHashes, zone: int, size: int, length: int, at: np.ndarray, low: np.ndarray, width: int
) -> np.ndarray:
    """Rows core and stretch for blocks of windows that start ``low`` to ``low + width - 1``
    before ``at``.

    ``core`` is what all windows of a full block share, ``stretch`` what they cover within
    the document.  Places count from the start of the document; ``hashes`` begin at ``zone``.
    """
    first = np.maximum(at - low - width + 1, 0)
    last = np.minimum(at - low, size - length)
    place = low.astype(U64) * U64(0xD6E8FEB86659FD93)
    core = hashes.of(at - low - zone, at - low - width + 1 + length - zone)
    edges = ((at - first).astype(U64) << U64(32)) + (at - last).astype(U64)
    stretch = _mixed(hashes.of(first - zone, last + length - zone) ^ _mixed(edges))
    return np.stack([_mixed(core ^ place), stretch]).view(np.int64)


def _units(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row per block of (doc_id, zone, places, keys)."""
    count = [places.shape[1] for _, _, places, _ in found]
    rows = np.hstack([np.vstack([places, keys]) for _, _, places, keys in found])
    owner = np.repeat(np.array([f[:2] for f in found], np.int64), count, axis=0).T
    return pd.DataFrame(dict(zip([*PLACE, "core", "stretch"], [*owner, *rows], strict=True)))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the words between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def symbols_of(text: str | None, unit: str) -> np.ndarray:
    """One number per byte or word of a text; none if it is null."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if unit == "bytes":
        return data
    starts, ends = word_bounds(data)
    return SpanHashes(SYMBOL[data]).of(starts, ends)


def _span_hashes(symbols: np.ndarray) -> SpanHashes:
    return SpanHashes(SYMBOL[symbols] if symbols.dtype == np.uint8 else symbols)


def _sorted_out(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: the repeated blocks, and the delegates of those that need a closer look.

    Blocks go by key and a share of their documents, and what is known of a key goes to all
    shares that hold it.  So no task gets all blocks of a passage that very many texts have.
    """
    units = units.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    held = units.groupBy("core", "share").agg(F.count("*").alias("n"), F.min("stretch").alias("least"), F.max("stretch").alias("most"))
    shared = held.groupBy("core").agg(
        F.sum("n").alias("n"), (F.min("least") != F.max("most")).alias("mixed"), F.collect_list("share").alias("shares")
    )
    shared = shared.where("n > 1").select("core", "mixed", F.explode("shares").alias("share"))
    met = stored(units.join(shared, ["core", "share"]), "shared_blocks")
    # Any member can speak for those that are alike; all columns come from the same row.
    alike = met.groupBy("core", "stretch", "share").agg(
        F.count("*").alias("n"), F.first("mixed").alias("mixed"), F.first(F.struct(*PLACE)).alias("place")
    )
    alike = alike.groupBy("core", "stretch").agg(
        F.sum("n").alias("n"), F.first("mixed").alias("mixed"), F.first("place").alias("place"), F.collect_list("share").alias("shares")
    )
    alike = stored(alike, "like_blocks")
    again = alike.where("n > 1").select("core", "stretch", F.explode("shares").alias("share"))
    repeated = met.join(again, ["core", "stretch", "share"]).select("doc_id", "at", "low")
    return repeated, alike.where("mixed").select("place.*")


def repeated_spans(docs: DataFrame, length: int = 400, unit: str = "bytes") -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat: doc_id (a hash of the text where it is null) and
    ``windows``, pairs of the first and last start of repeated windows of ``length`` symbols.

    Documents without repeated windows, such as null, empty or short texts, have no row.
    Copies of a row repeat each other.
    """
    width = 1 << int(length * 2 / 3).bit_length() - 1
    texts = docs.select(document_key().alias("doc_id"), "text")

    def anchor_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            found = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                symbols = symbols_of(text, unit)
                if len(symbols) >= length:
                    hashes = _span_hashes(symbols)
                    anchors = find_anchors(hashes, len(symbols), length, width)
                    found.append((doc, 0, anchors, block_keys(hashes, 0, len(symbols), length, *anchors[:2], width)))
            if found:
                yield _units(found)

    def cut_zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The stretches around anchors that need a closer look, joined where they overlap."""
        for batch in text_slices(batches):
            found = []
            for doc, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                symbols, places = symbols_of(text, unit), sorted(places, key=lambda p: p["at"])
                at = np.array([p["at"] for p in places])
                starts, ends = np.maximum(at - width + 1, 0), np.minimum(at + length, len(symbols))
                for part in np.split(np.arange(len(at)), np.flatnonzero(starts[1:] > ends[:-1]) + 1):
                    start, end = int(starts[part[0]]), int(ends[part[-1]])
                    found.append((doc, start, len(symbols), symbols[start:end].tobytes(), [places[i] for i in part]))
            yield pd.DataFrame(found, columns=["doc_id", "zone", "size", "symbols", "places"])

    def smaller_blocks(outer: int, width: int):
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for row in batch.itertuples():
                    hashes = _span_hashes(np.frombuffer(row.symbols, np.uint8 if unit == "bytes" else U64))
                    places = np.array([(p["at"], p["low"], p["near"], p["far"]) for p in row.places]).T
                    inner = np.repeat(places, outer // width, axis=1)
                    inner[1] += np.tile(np.arange(0, outer, width), places.shape[1])
                    inner = inner[:, (inner[1] <= inner[3]) & (inner[1] + width > inner[2])]
                    found.append((row.doc_id, row.zone, inner, block_keys(hashes, row.zone, row.size, length, *inner[:2], width)))
                if found:
                    yield _units(found)

        return cut

    windows = lambda found, width: found.select(
        "doc_id", F.greatest(F.col("at") - F.col("low") - width + 1, F.lit(0)).alias("first"), (F.col("at") - F.col("low")).alias("last")
    )
    units = stored(texts.mapInPandas(anchor_blocks, UNITS), "anchor_blocks")
    repeated, open_blocks = _sorted_out(units)
    found = windows(repeated, width)
    place = F.struct("at", "low", "near", "far")
    anchors = open_blocks.groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    zones = stored(texts.join(anchors, "doc_id").mapInPandas(cut_zones, ZONES), "zones").dropDuplicates(["doc_id", "zone"])
    wanted = zones
    while width > 1:
        outer, width = width, max(width // 8, 1)
        units = stored(wanted.mapInPandas(smaller_blocks(outer, width), UNITS), "blocks")
        repeated, open_blocks = _sorted_out(units)
        found = found.union(windows(repeated, width))
        places = open_blocks.groupBy("doc_id", "zone").agg(F.collect_list(place).alias("places"))
        wanted = zones.drop("places").join(places, ["doc_id", "zone"])
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("windows"))


def covered_bytes(data: np.ndarray, windows, length: int, unit: str) -> list[tuple[int, int]]:
    """The maximal byte runs that repeated windows cover; words go with the space behind them."""
    if windows is None or not len(windows):
        return []
    bounds = np.arange(len(data) + 1) if unit == "bytes" else np.append(word_bounds(data)[0], len(data))
    last_start = len(bounds) - 1 - length
    runs: list[tuple[int, int]] = []
    for first, last in sorted((w["first"], min(w["last"], last_start)) for w in windows):
        start, end = int(bounds[first]), int(bounds[last + length])
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without_repeats(text: pd.Series, windows: pd.Series, length: int, unit: str) -> pd.DataFrame:
    rows = []
    for t, w in zip(text, windows, strict=True):
        whole = (t or "").encode("utf-8", "surrogatepass")
        runs = covered_bytes(np.frombuffer(whole, np.uint8), w, length, unit)
        edges = [0, *(x for run in runs for x in run), len(whole)]
        kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        removed = len(whole) - len(kept)
        rows.append((len(whole), removed, len(runs), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if removed else t))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, length: int = 400, unit: str = "bytes", into: str = "repeats") -> DataFrame:
    """``docs`` (doc_id, text and any more columns) with a new column ``into``: n_bytes,
    n_removed, n_spans, kept_sha256 (of the bytes that are left) and kept_text.

    Everything that a window of ``length`` bytes or words covers is removed if the window
    also starts elsewhere, in the same or another document, wherever it stands.  In byte
    units a cut can part a character; kept_text leaves out such remains.  A text without
    repeats is kept as it is, a null text as null with no bytes.  A column named ``into`` is replaced.
    """
    spans = repeated_spans(docs, length, unit).select(F.col("doc_id").alias("__repeats_id"), "windows")
    joined = docs.join(spans, document_key() == spans["__repeats_id"], "left")

    def cut(text: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return without_repeats(text, windows, length, unit)

    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return joined.select(*[docs[c] for c in docs.columns if c != into], F.pandas_udf(cut, fields)(docs["text"], spans["windows"]).alias(into))
