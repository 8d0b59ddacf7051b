"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed placeholders.
Windows of template words are joined by hash with those of the benchmark; each hit is
then aligned word by word, and what stands in the placeholders must correspond.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.store import document_key, stored

NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = (
    "mm|cm|m|km|g|kg|mg|t|s|ms|min|h|l|ml|inches|inch|feet|foot|ft|yards?|miles?|ounces?|oz|pounds?|lbs?|"
    "gallons?|meters?|metres?|litres?|liters?|grams?|kilograms?|kilometers?|kilometres?|seconds?|minutes?|hours?|"
    "days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?"
)
NUMBERS = r"\p{N}+(?:[.,]\p{N}+)*"


def words(text: Column) -> Column:
    """Numbers and runs of letters, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"{NUMBERS}|[\p{{L}}\p{{M}}]+"), F.lit(0))


def template_words(text: Column) -> Column:
    """``words`` with numbers, units behind numbers, and capitalised words inside a
    sentence replaced by their placeholders; both arrays align."""
    text = F.regexp_replace(text, NUMBERS, NUMBER)
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll}0][,;:]? \p{Lu})[\p{L}\p{M}]*", NAME)
    text = F.regexp_replace(text, rf"0 ?(?:{UNITS})(?![\p{{L}}\p{{M}}])", f"{NUMBER} {UNIT}")
    return F.regexp_extract_all(F.lower(text), F.lit(r"[012]|[\p{L}\p{M}]+"), F.lit(0))


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _windows(of: Column, size: int, step: int, template: Column | None = None) -> Column:
    """(start, hash) of the windows that begin at every ``step``-th word.

    With a ``template``, windows of it count where at most half of them are placeholders,
    and those of the words themselves elsewhere.
    """
    starts = F.sequence(F.lit(0), F.size(of) - size, F.lit(step))

    def window(i: Column) -> Column:
        own = F.slice(of, i + 1, size)
        if template is not None:
            general = F.slice(template, i + 1, size)
            own = F.when(_slots(general) * 2 <= size, general).otherwise(own)
        return F.struct(i.alias("start"), F.xxhash64(own).alias("hash"))

    return F.when(F.size(of) >= size, F.transform(starts, window))


def _slots(template: Column) -> Column:
    return F.size(F.filter(template, _is_slot))


def _index(items: DataFrame, window: int, step: int, run: int) -> tuple[DataFrame, list]:
    """Windows of the items (item_id, item_start, hash), and how documents are to be read:
    rows of size, exact, dense and step.

    Items of fewer than ``window`` words are one exact window.  A window that is mostly
    placeholders is indexed by its own words.  Where an item has windows of both kinds, only
    some find a changed copy, so documents are read at every word.
    """
    words_in = F.size("item")
    must = F.least(F.lit(run), F.ceil(words_in * 0.8)).cast("int")
    exact = words_in < window
    sized = items.withColumn("exact", exact).withColumn("must", F.when(exact, words_in).otherwise(must))
    sized = sized.withColumn("size", F.least(F.lit(window), "must"))
    starts = F.sequence(F.lit(0), words_in - F.col("size"))
    general = F.slice("item_template", F.col("start") + 1, F.col("size"))
    # A capital at the start of an item can be a name within a document, so one more placeholder may stand there.
    own = F.when(F.col("exact") | ((_slots(general) + 1) * 2 > F.col("size")), F.xxhash64(F.slice("item", F.col("start") + 1, F.col("size"))))
    by_template = F.when(~F.col("exact") & (_slots(general) * 2 <= F.col("size")), F.xxhash64(general))
    windows = stored(
        sized.withColumn("start", F.explode(starts)).select("item_id", "item", "exact", "size", "must", "start", own.alias("own"), by_template.alias("general")),
        "benchmark_windows",
    )
    kinds = windows.groupBy("item_id", "item", "exact", "size", "must").agg(F.count("general").alias("light"), F.count("*").alias("all"))
    dense = ~F.col("exact") & (F.col("light") < F.col("all"))
    every = F.when(dense & (F.col("light") > 0), 1).otherwise(F.least(F.lit(step), F.col("must") - F.col("size") + 1))
    reading = kinds.groupBy("size", "exact").agg(F.max(dense).alias("dense"), F.min(every).alias("step")).collect()
    hashes = F.explode(F.array_compact(F.array("own", "general")))
    return windows.select("item_id", F.col("start").alias("item_start"), hashes.alias("hash")).distinct(), reading


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, step: int = 4, run: int = 13) -> DataFrame:
    """Benchmark items that stand in documents.

    A document holds an item if ``run`` template words in a row agree with it, or four
    fifths of a shorter item, and each slot value of the item always has the same value
    in the document.  Returns doc_id (a hash of the text where the id is null), item_id,
    start_word (of the run's alignment), run_words, item_words and n_slots, one row per
    document and item.

    Every window of the benchmark is indexed, so document windows at every ``step``-th word
    find each run of ``window + step - 1`` words; the step shrinks if a shorter run counts.
    Windows that are mostly placeholders say little and match by their own words only, as do
    items of fewer than ``window`` words, which must be there as a whole, however short.
    Null and empty texts match nothing; repeated rows count once.
    """
    items = stored(
        benchmark.select(document_key("item_id").alias("item_id"), "text")
        .select("item_id", words(F.col("text")).alias("item"), template_words(F.col("text")).alias("item_template"))
        .where(F.size("item") > 0)
        .dropDuplicates(["item_id", "item"]),
        "benchmark_items",
    )
    index, reading = _index(items, window, step, run)
    texts = docs.select(document_key().alias("doc_id"), "text")
    read = []
    for r in reading:
        if r["exact"] or r["dense"]:
            read.append(_windows(F.col("words"), r["size"], r["step"], None if r["exact"] else F.col("template")))
        else:
            read.append(_windows(F.col("template"), r["size"], r["step"]))
    none = F.array().cast("array<struct<start: int, hash: bigint>>")
    found = F.concat(none, *[F.coalesce(w, none) for w in read])
    own_words = words(F.col("text")) if any(r["exact"] or r["dense"] for r in reading) else F.lit(None)
    hits = (
        texts.select("doc_id", template_words(F.col("text")).alias("template"), own_words.alias("words"))
        .select("doc_id", F.explode(found).alias("w"))
        .select("doc_id", F.col("w.start").alias("start"), F.col("w.hash").alias("hash"))
        .join(index, "hash")
        .select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift"))
        .distinct()
    )
    aligned = (
        texts.join(stored(hits, "benchmark_hits"), "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", "shift", "item", "item_template", words(F.col("text")).alias("doc"), template_words(F.col("text")).alias("doc_template"))
    )
    skipped, begin = F.greatest(-F.col("shift"), F.lit(0)), F.greatest("shift", F.lit(0))
    length = F.least(F.size("item") - skipped, F.size("doc") - begin)
    part = lambda name, start: F.slice(name, start + 1, length)
    pairs = F.arrays_zip(
        part("item", skipped).alias("item"),
        part("doc", begin).alias("doc"),
        part("item_template", skipped).alias("item_template"),
        part("doc_template", begin).alias("doc_template"),
    )
    longest = F.aggregate(
        "pairs",
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")),
        lambda s, p: F.when(
            (p["item_template"] == p["doc_template"]) | (p["item"] == p["doc"]),
            F.struct((s["now"] + 1).alias("now"), F.greatest(s["best"], s["now"] + 1).alias("best")),
        ).otherwise(F.struct(F.lit(0).alias("now"), s["best"].alias("best"))),
        lambda s: s["best"],
    )
    slots = F.array_distinct(
        F.transform(
            F.filter("pairs", lambda p: _is_slot(p["item_template"]) & (p["item_template"] == p["doc_template"])),
            lambda p: F.struct(p["item"].alias("item"), p["doc"].alias("doc")),
        )
    )
    return (
        aligned.select("doc_id", "item_id", begin.alias("start_word"), F.size("item").alias("item_words"), pairs.alias("pairs"))
        .select("doc_id", "item_id", "start_word", "item_words", longest.alias("run_words"), slots.alias("slots"))
        .where(F.col("run_words") >= F.when(F.col("item_words") < window, F.col("item_words")).otherwise(F.least(F.lit(run), F.ceil(F.col("item_words") * 0.8))))
        .where(F.size("slots") == F.size(F.array_distinct(F.col("slots.item"))))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("run_words", (-F.col("start_word")).alias("before"), "item_words", F.size("slots").alias("n_slots"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.run_words", "best.item_words", "best.n_slots")
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least_words: int = 5, **how) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds a benchmark item.

    Items of fewer than ``least_words`` words, such as "Yes", stand in ordinary texts too.
    ``find_leaks`` reports them, but no document goes because of them.
    """
    found = find_leaks(docs, benchmark, **how).where(F.col("item_words") >= least_words)
    leaked = stored(found.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked")
    return docs.join(leaked, document_key() == leaked["leaked_id"], "left_anti")
