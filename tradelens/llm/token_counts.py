"""Lengths of the documents in flat token files.

The files hold nothing but token ids of a fixed width, with a separator id behind each
document, and may be of any size.  Blocks of them are searched on their own; a prefix scan
over the last separator of each block then gives documents that cross blocks their start.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.files import open_storage
from tradelens.llm.store import stored


def document_lengths(
    spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = 32 << 20
) -> DataFrame:
    """path, start_token, n_tokens and ended of each document in the files below ``folder``.

    Ids are little-endian and unsigned, ``width`` bytes (1, 2, 4 or 8) each.  n_tokens doesn't
    count the separator, so two separators in a row hold an empty document.  Tokens behind
    the last separator are a document that hasn't ended.  Empty files hold none, and bytes
    at the end that don't fill a token are left out.
    """
    block = max(block_bytes // width, 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select("path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block))).alias("first"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                store, path = open_storage(row.path)
                with store.open_input_file(path) as file:
                    data = file.read_at(min(block, row.tokens - row.first) * width, row.first * width)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{width}") == separator) + row.first
                yield pd.DataFrame({"path": [row.path], "tokens": [row.tokens], "first": [row.first], "ends": [ends]})

    found = stored(blocks.repartition("path", "first").mapInPandas(search, "path string, tokens long, first long, ends array<long>"), "separators")
    # The scan takes one number per block, however many documents it holds.
    in_file = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.element_at("ends", F.when(F.size("ends") > 0, -1)).alias("last_end")
    scanned = found.select("path", "first", last_end).select("path", "first", F.coalesce(F.max("last_end").over(in_file), F.lit(-1)).alias("before"))
    stitched = found.join(scanned, ["path", "first"])
    # The last block also closes the document that has no separator behind it.
    last = F.col("first") + block >= F.col("tokens")
    newest = F.coalesce(F.element_at("ends", F.when(F.size("ends") > 0, -1)), "before")
    ends = F.when(last & (newest < F.col("tokens") - 1), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("before"), "stops")
    documents = stitched.select("path", "tokens", "before", ends.alias("stops")).select(
        "path", "tokens", F.explode(F.arrays_zip(F.slice(starts, 1, F.size("stops")).alias("before"), F.col("stops").alias("stop"))).alias("d")
    )
    return documents.select(
        "path",
        (F.col("d.before") + 1).alias("start_token"),
        (F.col("d.stop") - F.col("d.before") - 1).alias("n_tokens"),
        (F.col("d.stop") < F.col("tokens")).alias("ended"),
    )
