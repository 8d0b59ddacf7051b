"""Keys, samples and intermediate tables of the corpus jobs."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.storage import stored

__all__ = ["document_key", "least_hashes", "likely_among", "stored", "text_slices"]

#: Characters of text that a task works on at a time; longer texts come alone.
SLICE_CHARS = 1 << 21
#: Bits in one of Spark's bitmaps, and how many of these a filter of keys has at most: 8 MB.
BITMAP, MOST_BITMAPS = 1 << 15, 1 << 11


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id of a row, or a hash of its text where the id is null."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(F.col(text_col)))


def text_slices(batches: Iterator[pd.DataFrame], text_col: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in parts with about SLICE_CHARS characters each, so that what
    a task derives from texts doesn't grow with the number of rows in a batch."""
    for batch in batches:
        upto = batch[text_col].str.len().fillna(0).astype("int64").cumsum()
        for _, part in batch.groupby(upto // SLICE_CHARS, sort=False):
            yield part.reset_index(drop=True)


def least_hashes(rows: DataFrame, size: int, key: str) -> DataFrame:
    """A repeatable sample: the ``size`` rows with the smallest hashes of ``key``.

    A cut that follows from the number of rows leaves hardly more than that for sorting, so
    what tasks pass on doesn't grow with their number.
    """
    share = (size + 8 * math.sqrt(size) + 16) / max(rows.count(), 1)
    hashed = F.xxhash64(key)
    few = rows if share >= 1 else rows.where(hashed < int((share - 0.5) * 2**64))
    return few.orderBy(hashed, key).limit(size)


def likely_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is in the only column of ``keys``, and a few others.

    Before a join this keeps most rows without a match out of the shuffle.  Keys set bits by
    their hashes, eight bits for each key as long as they fit; more keys let more rows through.
    """
    bitmaps = min(keys.count() * 8 // BITMAP + 1, MOST_BITMAPS)
    place = lambda name: F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(bitmaps * BITMAP)) + 1  # Spark's bitmaps count from 1
    places = keys.select(place(keys.columns[0]).alias("place"))
    marked = places.groupBy(F.bitmap_bucket_number("place").alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros((bitmaps, BITMAP // 8), np.uint8)
    for n, found in marked.collect():
        bits[n - 1] = np.frombuffer(found, np.uint8)
    bits = bits.ravel()

    def marks(place: pd.Series) -> pd.Series:
        at = place.to_numpy() - 1
        return pd.Series(bits[at >> 3] >> (at & 7) & 1 == 1)

    return rows.where(F.pandas_udf(marks, "boolean")(place(column)))
