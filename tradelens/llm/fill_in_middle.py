"""Fill-in-the-middle rearrangement of training texts.

A text is cut at two of its unit boundaries (characters, words or lines), and its middle
part moves to the end, behind markers, so that a model learns to fill gaps.  Boundaries are
bytes of the encoded text; a compressed set of them finds the byte of any unit without
decoding or listing all of them.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.store import document_key

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Bytes that one container of a boundary set covers.
REACH = 1 << 16
ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _starts_word(data: np.ndarray, before: int) -> np.ndarray:
    space = _is_space(np.append(np.uint8(before), data))
    return space[:-1] & ~space[1:]


#: Per unit, which bytes begin one, given the bytes and the one before them.
UNITS: dict[str, Callable[[np.ndarray, int], np.ndarray]] = {
    "characters": lambda data, before: (data & 0xC0) != 0x80,
    "words": _starts_word,
    "lines": lambda data, before: np.append(before, data[:-1]) == 10,
}


def _array(begins: np.ndarray) -> Callable[[int], int]:
    places = np.flatnonzero(begins).astype(np.uint16)
    return lambda k: int(places[k])


def _bitmap(begins: np.ndarray) -> Callable[[int], int]:
    bits = np.packbits(begins)
    upto = np.cumsum(ONES[bits], dtype=np.int32)

    def select(k: int) -> int:
        byte = int(np.searchsorted(upto, k, "right"))
        left = k - int(upto[byte] - ONES[bits[byte]])
        return 8 * byte + int(np.flatnonzero(np.unpackbits(bits[byte : byte + 1]))[left])

    return select


def _runs(begins: np.ndarray) -> Callable[[int], int]:
    edges = np.flatnonzero(np.diff(begins.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
    upto = np.cumsum(edges[:, 1] - edges[:, 0])

    def select(k: int) -> int:
        run = int(np.searchsorted(upto, k, "right"))
        return int(edges[run, 1] - (upto[run] - k))

    return select


class BoundarySet:
    """The places in a text where its units begin, and its end.

    Each 65,536 bytes have a container in the form that is smallest for them: an array of
    places, a bitmap or runs.  Their cumulative sizes tell which container holds a boundary.
    """

    def __init__(self, data: np.ndarray, unit: str = "characters"):
        self.end = len(data)
        self.containers: list[Callable[[int], int]] = []
        sizes = []
        for start in range(0, len(data), REACH):
            begins = UNITS[unit](data[start : start + REACH], int(data[start - 1]) if start else 0)
            if not start:
                begins[0] = True
            size, runs = int(begins.sum()), int((begins[1:] > begins[:-1]).sum()) + int(begins[0])
            form = min((4 * runs, _runs), (2 * size, _array), (REACH // 8, _bitmap), key=lambda f: f[0])[1]
            self.containers.append(form(begins))
            sizes.append(size)
        self.upto = np.cumsum(sizes, dtype=np.int64)

    def __len__(self) -> int:
        """Number of units."""
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The byte where unit ``k`` begins, counted from 0; the end for ``k`` = number of units."""
        if k == len(self):
            return self.end
        at = int(np.searchsorted(self.upto, k, "right"))
        return at * REACH + self.containers[at](k - (int(self.upto[at - 1]) if at else 0))


def rearrange(text: str | None, form: str, draws: tuple[int, int], unit: str) -> tuple[int, int | None, int | None, str]:
    """Number of units, units before the first and between both cuts, and the new text."""
    whole = (text or "").encode("utf-8", "surrogatepass")
    bounds = BoundarySet(np.frombuffer(whole, np.uint8), unit)
    n = len(bounds)
    if form == "plain":
        return n, None, None, text or ""
    low, high = sorted(draw % (n + 1) for draw in draws)
    first, last = bounds.select(low), bounds.select(high)
    prefix, middle, suffix = (p.decode("utf-8", "surrogatepass") for p in (whole[:first], whole[first:last], whole[last:]))
    p, s, m = MARKERS
    front = f"{s}{suffix}{p}{prefix}" if form == "spm" else f"{p}{prefix}{s}{suffix}"
    return n, low, high - low, f"{front}{m}{middle}"


def fill_in_middle(
    docs: DataFrame, unit: str = "characters", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, into: str = "fim"
) -> DataFrame:
    """``docs`` (doc_id, text and any more columns) with a column ``into``: n (units), form,
    prefix_units, middle_units and output.

    ``form`` is psm (prefix, suffix, middle) or spm (suffix first, ``spm_percent`` of the
    rearranged texts), or plain where the text stays as it is: in ``plain_percent`` of all
    texts, and where it is null, empty or holds a marker itself.  Draws come from ``seed``
    and the id alone, or from a hash of the text where the id is null, so reruns agree and
    repeated rows get equal results.  A column of the name ``into`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), document_key().cast("string")), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(docs["text"], F.lit(""))
    marked = text.contains(MARKERS[0]) | text.contains(MARKERS[1]) | text.contains(MARKERS[2])
    form = (
        F.when((text == "") | marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
        .when(draw[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )

    def cut(text: pd.Series, form: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, f, (a, b), unit) for t, f, a, b in zip(text, form, one, two, strict=True)]
        made = pd.DataFrame(rows, columns=["n", "prefix_units", "middle_units", "output"])
        made.insert(1, "form", form)
        return made.astype({"prefix_units": "Int64", "middle_units": "Int64"})

    fields = "n long, form string, prefix_units long, middle_units long, output string"
    return docs.withColumn(into, F.pandas_udf(cut, fields)(docs["text"], form, draw[0], draw[1]))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, "|".join(MARKERS), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
