"""Web archives (WARC files): writing pages as records, and reading records in chunks.

Payloads travel as rows of record and chunk number, a fixed number of bytes each, both on
the way into an archive and out of it.  Digests are carried from chunk to chunk, so no
task holds a whole record, however large its payload is.  Pages with equal payloads are
stored once; the others refer to that record.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.files import open_storage
from tradelens.llm.store import stored

#: Bytes of a payload in one row.
CHUNK = 1 << 16
#: Compressed bytes after which a task starts the next archive.
ARCHIVE_BYTES = 1 << 29
#: Compression level; higher ones take twice the time for a few percent.
LEVEL = 3
#: Shares of a group of equal payloads, so that a large group is spread over tasks.
SHARES = 64
PAGE_ID = "<urn:x-page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, n_records long, n_bytes long"
RECORDS = (
    "path string, record_id string, record_type string, url string, refers_to string, "
    "chunk int, data binary, n_bytes long, sha1 string, last boolean"
)


def page_of(record_id: str = "record_id") -> Column:
    """The page id in a record id that ``write_archives`` gave; null in others."""
    return F.regexp_extract(record_id, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")


def payload_chunks(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The rows that make up the records of ``pages`` (page_id, url, html), those of a
    record one after the other: page_id, url, refers_to, n_bytes, sha1, chunk and data.

    Of equal payloads of at least ``least_bytes`` the page with the largest id is stored;
    the others hold no data and ``refers_to`` that id.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("n_bytes"), F.sha1("payload").alias("sha1"), F.pmod(F.xxhash64("page_id"), F.lit(SHARES)).alias("share")
    )
    large = rows.where(F.col("n_bytes") >= least_bytes)
    shares = large.groupBy("sha1", "share").agg(F.count("*").alias("n"), F.max("page_id").alias("page_id"))
    equal = shares.groupBy("sha1").agg(F.sum("n").alias("n"), F.max("page_id").alias("first"), F.collect_list("share").alias("shares"))
    equal = equal.where("n > 1").select("sha1", "first", F.explode("shares").alias("share"), F.lit(least_bytes).alias("least"))
    again = (F.col("n_bytes") >= F.col("least")) & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(equal, ["sha1", "share"], "left").withColumn("refers_to", F.when(again, F.col("first")))
    chunks = F.when(F.col("refers_to").isNull(), F.ceil(F.col("n_bytes") / CHUNK)).otherwise(0)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.greatest(chunks - 1, F.lit(0)).cast("int"))).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    return rows.select("page_id", "url", "refers_to", "n_bytes", "sha1", "chunk", data.alias("data"))


def record_head(row, written_at: str) -> bytes:
    """Everything of a record that stands before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.n_bytes}\r\n\r\n"
    revisit = not pd.isna(row.refers_to)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if pd.isna(row.page_id) else PAGE_ID.format(int(row.page_id)),
        "WARC-Date": written_at,
        # White space would end the field or the address.
        "WARC-Target-URI": re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), row.url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.sha1)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row.n_bytes),
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": PAGE_ID.format(int(row.refers_to))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "")
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode("utf-8", "surrogatepass")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) to compressed archives
    in ``folder``; return them (path, n_records, n_bytes).

    A null html is an empty payload.  A row without an id gets a random record id, and none
    refers to it.  Each attempt of a task writes archives of its own, and only those of
    finished tasks are returned, so what a lost executor left isn't read.
    """
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_storage(folder)
        store.create_dir(root)
        name, out, n_records = "", None, 0

        def finished() -> pd.DataFrame:
            size = out.tell()
            out.close()
            return pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": n_records, "n_bytes": size})

        for batch in batches:
            for row in batch.itertuples():
                if not row.chunk:
                    if out and out.tell() > ARCHIVE_BYTES:
                        yield finished()
                        out = None
                    if not out:
                        name, n_records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    packed, digest, left = zlib.compressobj(LEVEL, wbits=31), hashlib.sha1(), 0 if row.data is None else row.n_bytes
                    out.write(packed.compress(record_head(row, written_at)))
                    n_records += 1
                if row.data is not None:
                    digest.update(row.data)
                    left -= len(row.data)
                    out.write(packed.compress(row.data))
                if not left:
                    if row.data is not None and digest.hexdigest() != row.sha1:
                        raise ValueError(f"payload of page {row.page_id} doesn't match its digest")
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
        if out:
            yield finished()

    return stored(payload_chunks(pages, least_bytes).mapInPandas(write, ARCHIVES), "archives")


class Unpacked:
    """The bytes of a file, of which every record may be compressed on its own."""

    def __init__(self, file):
        self.file, self.unzip, self.ready, self.packed = file, None, bytearray(), None

    def _more(self) -> bool:
        """Unpack a little more, however far the data expand; False at the end of the file."""
        part = self.unzip
        data = part and (part.unused_data if part.eof else part.unconsumed_tail) or self.file.read(CHUNK)
        if self.packed is None:
            self.packed = data[:2] == b"\x1f\x8b"
        if self.packed and data and (not part or part.eof):
            self.unzip = part = zlib.decompressobj(31)
        if part and not part.eof:
            got = part.decompress(data, CHUNK)
            self.ready += got
            return bool(data or got)
        self.ready += data
        return bool(data)

    def read(self, size: int) -> bytes:
        """Up to ``size`` bytes; fewer only at the end of the file."""
        while len(self.ready) < size and self._more():
            pass
        data = bytes(self.ready[:size])
        del self.ready[:size]
        return data

    def head(self, most: int | None = None) -> tuple[dict[str, str], int]:
        """The fields up to an empty line, names in lower case and the first line under "",
        and the number of bytes they take, ``most`` at most."""
        fields, size, name = {}, 0, None
        while most is None or size < most:
            while (end := self.ready.find(b"\n")) < 0 and self._more():
                pass
            line = self.read(min(end + 1 or len(self.ready), len(self.ready) if most is None else most - size))
            size += len(line)
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            if not line or (not text and fields):
                break
            if not fields:
                fields[""] = text
            elif text[0] in " \t" and name:
                fields[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        return fields, size


def _hex(digest: str | None) -> str | None:
    """A ``sha1:`` field in hexadecimal."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def chunks_of(file) -> Iterator[dict]:
    """The records of an open archive, chunk by chunk."""
    data = Unpacked(file)
    while True:
        fields, size = data.head()
        if not size:
            return
        if not fields.get("", "").startswith("WARC/"):
            if any(fields.values()):
                raise ValueError(f"no record begins with {fields['']!r}")
            continue  # empty lines between records
        left, web = int(fields["content-length"]), {}
        if fields.get("content-type", "").lower().startswith("application/http"):
            web, size = data.head(left)
            left -= size
        record = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
        }
        if record["record_type"] == "revisit":
            data.read(left)
            size = web.get("content-length", "")
            yield record | {"chunk": 0, "data": None, "n_bytes": int(size) if size.isdigit() else None, "sha1": _hex(fields.get("warc-payload-digest")), "last": True}
            continue
        digest, seen, chunk = hashlib.sha1(), 0, 0
        while left or not chunk:
            piece = data.read(min(left, CHUNK))
            if left and not piece:
                raise EOFError(f"record {record['record_id']} ends too early")
            digest.update(piece)
            left, seen = left - len(piece), seen + len(piece)
            yield record | {"chunk": chunk, "data": piece, "n_bytes": seen, "sha1": digest.hexdigest(), "last": not left}
            chunk += 1


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (path), one row per chunk of their payload.

    ``chunk`` counts from 0; n_bytes and sha1 cover the payload up to and with the chunk, so
    on the row marked ``last`` they are those of all of it.  A revisit has one row without
    data, with size and digest of the payload it stands for.  The HTTP header isn't part of
    a payload.  A damaged or cut archive fails the job.
    """
    fields = [f.strip().split()[0] for f in RECORDS.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = open_storage(path)
                with store.open_input_stream(name, compression=None) as file:
                    rows = []
                    for row in chunks_of(file):
                        rows.append({"path": path} | row)
                        if len(rows) == 256:
                            yield pd.DataFrame(rows, columns=fields)
                            rows = []
                    yield pd.DataFrame(rows, columns=fields)

    # One archive per task, as far as Spark deals them out evenly.
    return archives.select("path").repartition(max(archives.count(), 1)).mapInPandas(read, RECORDS)
