"""Fill-in-the-middle cuts, web archives and ranked search, on made-up texts."""

import gzip
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import ranked_search, web_archives
from tradelens.llm.fill_in_middle import MARKERS, BoundarySet, fill_in_middle, restored
from tradelens.llm.ranked_search import ranked_documents
from tradelens.llm.web_archives import chunks_of, page_of, read_archives, write_archives

DOCS = "doc_id long, text string, n int, form string, output string, score double"
PAGES = "page_id long, url string, html string, sha1 string, share int, path string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x", "y", 0.5) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize(
    "text",
    ["a" * 200_000, "é" * 90_000, "aé€" * 30_000, "one  two\n" * 9000, ("x" * 70_000 + "\n") * 3, "\n\n a", "𝄞", ""],
)
def test_boundaries_of_every_container_form(text):
    data = text.encode()
    words = [m.start() for m in re.finditer(rb"(?<![^ \n])[^ \n]", data)]
    expected = {
        "characters": np.cumsum([0, *(len(c.encode()) for c in text)]).tolist(),
        "words": [*sorted({0, *words} if data else []), len(data)],
        "lines": [*sorted({0, *(m.end() for m in re.finditer(b"\n", data) if m.end() < len(data))} if data else []), len(data)],
    }
    for unit, places in expected.items():
        bounds = BoundarySet(np.frombuffer(data, np.uint8), unit)
        assert len(bounds) == len(places) - 1
        some = range(len(places)) if len(places) < 50 else [0, 1, len(places) // 3, len(places) // 2, len(places) - 2, len(places) - 1]
        assert [bounds.select(k) for k in some] == [places[k] for k in some]


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_rearranged_texts_hold_all_of_the_original(spark, unit):
    rnd = random.Random(3)
    texts = [None, "", "a", "<M> within", "<", "<P", *["".join(rnd.choice("ab é€\n<>PSM") for _ in range(rnd.randint(1, 80))) for _ in range(200)], "long é " * 50_000]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 9")).withColumn("doc_id", F.expr("if(doc_id = 8, null, doc_id)"))
    made = fill_in_middle(docs, unit).withColumn("whole", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(made) == len(texts) + 9
    assert all(r["whole"] == (r["text"] or "") for r in made)
    forms = Counter(r["fim"]["form"] for r in made)
    assert min(forms.values()) > 10 and len(forms) == 3
    for r in made:
        form, n, output = r["fim"]["form"], r["fim"]["n"], r["fim"]["output"]
        assert form == "plain" or [output.count(m) for m in MARKERS] == [1, 1, 1]
        assert form == "plain" or 0 <= r["fim"]["prefix_units"] + r["fim"]["middle_units"] <= n
        assert unit != "characters" or n == len(r["text"] or "")
    repeated = [r for r in made if r["doc_id"] is not None and r["doc_id"] < 8]
    assert len({tuple(r["fim"]) + (r["doc_id"],) for r in repeated}) == 8
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_pages_return_from_their_archives(spark, scratch_dir):
    rnd = random.Random(4)
    long = "".join(chr(rnd.randrange(32, 5000)) for _ in range(150_000))
    html = [None, "", "short", "short", "same " * 300, "same " * 300, long, "same " * 300, long, "once " * 300, "x" * web_archives.CHUNK]
    rows = [(i, None if i == 3 else f"http://h.example/{i} ü\n", h, "s", 1, "p") for i, h in enumerate(html)]
    rows += [(None, "http://h.example/none", "same " * 300, "s", 1, "p"), rows[7]]
    archives = write_archives(spark.createDataFrame(rows, PAGES), f"{scratch_dir}/archives")
    assert archives.agg(F.sum("n_records")).first()[0] == len(rows)
    chunks = read_archives(archives).withColumn("page_id", page_of()).withColumn("first", page_of("refers_to")).collect()
    ends = [r for r in chunks if r["last"]]
    assert len(ends) == len(rows)
    assert {r["page_id"]: r["first"] for r in ends if r["record_type"] == "revisit"} == {4: 7, 5: 7, 6: 8, None: 7}
    stored = {r["page_id"]: r for r in ends}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        parts = sorted((r["chunk"], bytes(r["data"])) for r in chunks if r["page_id"] == i and r["data"] is not None)
        assert stored[i]["n_bytes"] == len(payload)
        if stored[i]["record_type"] == "response" and i != 7:
            assert b"".join(p for _, p in parts) == payload
            assert all(len(p) <= web_archives.CHUNK for _, p in parts)
    assert stored[8]["sha1"] == stored[6]["sha1"] and stored[4]["sha1"] != stored[9]["sha1"]
    assert stored[1]["url"] == "http://h.example/1%20ü%0A" and stored[3]["url"] is None
    nothing = write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/none")
    assert read_archives(nothing).count() == 0


def test_archives_of_others():
    """Records as other tools write them, compressed or not; a cut archive is an error."""
    record = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/http;\r\n  msgtype=response\r\n"
        b"Content-Length: 29\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\ndata\r\n\r\n"
    )
    for archive in (record, gzip.compress(record), gzip.compress(record[:68]) + gzip.compress(record[68:])):
        info, page = chunks_of(io.BytesIO(archive))
        assert (info["record_type"], info["data"], page["data"], page["n_bytes"]) == ("warcinfo", b"hello", b"data", 4)
    with pytest.raises(EOFError):
        list(chunks_of(io.BytesIO(record[:-6])))


def expected_ranks(texts: list, items: list, k: int) -> list:
    """Scores of every document for every item."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower)))
    counts = [terms(t) for t in texts]
    n, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(w for c in counts for w in c)
    out = []
    for item, text in enumerate(items):
        scores = []
        for doc, c in enumerate(counts):
            m = 75 + 25 * c.total() * n // max(length, 1)
            score = sum(
                often * math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w, often in terms(text).items()
                if c[w]
            )
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("query_chars", [1 << 25, 500])
def test_search_ranks_like_a_full_comparison(spark, monkeypatch, query_chars):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(ranked_search, "PIECE", 3000)
    rnd = random.Random(9)
    words = ["".join(rnd.choice("abcdéß漢7") for _ in range(rnd.randint(1, 4))) for _ in range(150)]
    some = lambda n: rnd.choice([" ", "-", ". "]).join(rnd.choice(words[: rnd.randint(3, 150)]).title() for _ in range(n))
    texts = [None, "", "... !", *[some(rnd.randint(1, 120)) for _ in range(900)], some(20_000)]
    texts += [rnd.choice(texts[3:40]) for _ in range(150)]
    items = [None, "", "nothingofthis", *[some(rnd.randint(1, 15)) for _ in range(40)]]
    asked = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, rank int")
    got = ranked_documents(documents(spark, texts).repartition(5), asked.union(asked.limit(9)), k=7)
    assert sorted(map(tuple, got.collect())) == expected_ranks(texts, items, 7)


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a b"), (None, "b")], "item_id long, text string")
    docs = documents(spark, ["a", "b c", "d"])
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0
    assert {r["item_id"]: r["doc_id"] for r in ranked_documents(docs, items).where("rank = 1").collect()} == {1: 0, None: 1}
