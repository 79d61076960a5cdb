"""WARC archives of web pages with a two-level capture index.

Pages are sorted by reversed-host URL key over all partitions and written as
gzip members, one per record. A payload stored elsewhere in full becomes a revisit
record that refers to it. Per archive, the index entries (key, place, length) are
compressed in blocks; a sparse directory holds one row per block with its first and
last key. A lookup finds the block by the directory, the entry by binary search in
the block, and reads only that entry's bytes of the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.tables import read_table, written
from revcycle.llm.urls import url_host
from revcycle.session import run_folder

ENTRIES_PER_BLOCK = 1000
READ_BYTES = 16 << 20  # archive bytes that one task reads
BATCH_BYTES = 8 << 20  # payload bytes that a reader holds, or one larger page
DIRECTORY = ("archive string, index string, first_key string, last_key string, block_at long, block_bytes long, "
             "entries long, record_bytes long")
CAPTURE = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def url_key(url: Column | str) -> Column:
    """Host labels in reverse, then the rest: ``com,example,www)/path?query``. Null URLs have an empty key."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(url_host(url), r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | str | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None,
            revisit: bool, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f%]", lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>")
    lines += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """A record as a ``CAPTURE`` row; payload size and digest of a response are taken from the payload itself."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    url = unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None
    page_id, refers_to = (int(x[10:-1]) if len(x := fields.get(name, "")) > 11 else None
                          for name in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page_id, url, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", refers_to, None
    return page_id, url, len(payload), _digest(payload), "response", None, payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
                   entries_per_block: int = ENTRIES_PER_BLOCK) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index directory.

    Of equal payloads of at least ``min_revisit_bytes`` the one with the largest page_id is
    stored; the others revisit it. Null html is an empty payload, other columns are ignored.
    ``folder`` is a shared folder or URI that every executor can write to. Each task writes
    files of its own; files of a failed attempt are in no directory row and so are never read.
    """
    @F.pandas_udf("binary")
    def response(page_id: pd.Series, url: pd.Series, html: pd.Series, digest: pd.Series) -> pd.Series:
        records = (_record(i, u, payload := h.encode(), len(payload), d, None, False, date)
                   for i, u, h, d in zip(page_id, url, html, digest))
        return pd.Series([gzip.compress(record, 6) for record in records], dtype=object)

    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                        F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
                .where("copies > 1").select("digest", "stored_id", F.lit(True).alias("is_repeated")))
    # pages move as compressed records; a revisit needs its payload's size and digest alone
    packed = rows.withColumn("record", response(F.col("page_id").cast("string"), "url", "html", "digest")).drop("html")
    is_revisit = F.col("is_repeated").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    sized = packed.join(repeated, "digest", "left").withColumns(
        {"record": F.when(~is_revisit, F.col("record")), "key": url_key(F.col("url"))})
    placed = sized.repartitionByRange("key", "page_id", "digest").sortWithinPartitions("key", "page_id", "digest")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/capture-{uuid.uuid4().hex}"
        archive = index = stored = None
        place, block_at, block, directory = 0, 0, [], []

        def close_block() -> None:
            nonlocal block_at, block
            packed = gzip.compress("\n".join(json.dumps(entry) for entry in block).encode(), 6)
            index.write(packed)
            directory.append((f"{name}.warc.gz", f"{name}.cdx.gz", block[0][0], block[-1][0], block_at, len(packed),
                              len(block), sum(entry[2] for entry in block)))
            block_at, block = block_at + len(packed), []

        for batch in batches:
            for page_id, url, record, size, digest, key, stored_id, repeats in zip(
                    *(batch[c].astype(object).where(batch[c].notna(), None)
                      for c in ("page_id", "url", "record", "size", "digest", "key", "stored_id", "is_repeated"))):
                if archive is None:
                    archive, index = (system.open_output_stream(name + end, compression=None)
                                      for end in (".warc.gz", ".cdx.gz"))
                page_id, stored_id = (None if x is None else int(x) for x in (page_id, stored_id))
                # rows repeated in full lie next to each other: the first is stored
                revisit = bool(repeats) and (page_id != stored_id or stored == (page_id, digest))
                stored = stored if revisit else (page_id, digest)
                if revisit:
                    record = gzip.compress(_record(page_id, url, b"", size, digest, stored_id, True, date), 6)
                archive.write(record)
                block.append((key, place, len(record)))
                place += len(record)
                if len(block) == entries_per_block:
                    close_block()
        if archive is not None:
            if block:
                close_block()
            archive.close()
            index.close()
        yield pd.DataFrame(directory, columns=[f.split()[0] for f in DIRECTORY.split(", ")])

    return written(placed.mapInPandas(write, DIRECTORY), "capture-directory")


def read_captures(directory: DataFrame, folder: str, key: str | None = None, with_payload: bool = True) -> DataFrame:
    """Captures read back by way of the index: all, or those whose URL key is ``key``.

    Only blocks that can hold the key are opened, and only its records are read. A task reads
    about ``READ_BYTES`` of archives and holds ``BATCH_BYTES`` of payloads at a time. Without
    ``with_payload`` sizes and digests are still taken from the payloads, which then stay in their task.
    """
    if key is not None:
        directory = directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key))

    fields = [f.split()[0] for f in CAPTURE.split(", ")][:None if with_payload else -1]

    def table(captures: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(captures, columns=fields).astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = FileSystem.from_uri(folder)
        for block in (row for batch in batches for row in batch.itertuples()):
            with system.open_input_file(block.index) as index, system.open_input_file(block.archive) as archive:
                lines = gzip.decompress(index.read_at(block.block_bytes, block.block_at)).split(b"\n")
                entries = [json.loads(line) for line in lines]
                if key is not None:
                    low = bisect_left(entries, key, key=lambda entry: entry[0])
                    entries = [entry for entry in entries[low:] if entry[0] == key]
                captures, held = [], 0
                for _, place, size in entries:
                    capture = _parse(gzip.decompress(archive.read_at(size, place)))
                    captures.append(capture[:len(fields)])
                    held += len(capture[-1] or b"") if with_payload else 0
                    if held >= BATCH_BYTES:
                        yield table(captures)
                        captures, held = [], 0
            yield table(captures)

    blocks, size = directory.agg(F.count("*"), F.coalesce(F.sum("record_bytes"), F.lit(0))).first()
    # the directory is far smaller than what it points to, so its own size says nothing about the work
    tasks = max(1, min(blocks, max(directory.sparkSession.sparkContext.defaultParallelism, -(-size // READ_BYTES))))
    return directory.repartition(tasks).mapInPandas(read, CAPTURE if with_payload else CAPTURE.rpartition(",")[0])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read every capture back."""
    folder = run_folder(spark, "archives")
    directory = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_captures(directory, folder, with_payload=False).drop("url")
