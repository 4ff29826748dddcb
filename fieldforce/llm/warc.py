"""WARC archives of web pages: written with repeated payloads stored once, read back by verified record chains.

The text that starts a record may also stand inside a payload. Readers therefore
treat every such place as a mere candidate and note where its record would end.
Only candidates on the chain from the start of the file are records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm.text import delete_folder, encoded, read_table, shared_folder

MAGIC = "WARC/1.1\r\n"
#: Payloads of fewer bytes are stored again each time.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """A header line; left out if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n", ""), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to gzip-compressed archives in a new folder.

    Of the pages with equal payloads of LEAST_REVISIT_BYTES or more, the one with the
    smallest key is a response; the others revisit it and hold no payload. A null
    payload is empty. The record blocks are HTTP responses in UTF-8.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumns({"bytes": F.octet_length("payload"), "digest": F.sha2(F.col("payload").cast("binary"), 256)})
    firsts = rows.filter(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first != last")
    told = rows.join(firsts.select("digest", "first"), "digest", "left").withColumn("revisits", F.coalesce(F.col("first") != F.col("key"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), _line("Content-Length", F.col("bytes")), F.lit("\r\n"))
    body = F.when(F.col("revisits"), "").otherwise(F.col("payload"))
    original = F.when(F.col("revisits"), F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))
    record = F.concat(
        F.lit(MAGIC),
        _line("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(f">\r\nWARC-Date: {date}\r\n")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Refers-To", original),
        _line("WARC-Profile", F.when(F.col("revisits"), REVISIT_PROFILE)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit("\r\n"),
        http,
        body,
    )
    # A record ends with two line breaks, which the writer puts after every row.
    told.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def _fields(head: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value for name, value in _FIELD.findall(head)}


def _parsed(head: dict[bytes, bytes], block: bytes) -> tuple[str | None, str | None, str | None, str | None, int, str, bytes]:
    """Type, id, URI, record referred to, size and digest of the full payload, and what the record holds of it."""
    http_end = block.find(b"\r\n\r\n") + 4 if head.get(b"content-type", b"").startswith(b"application/http") else 0
    payload = block[http_end:]
    text = {name: value.decode("utf-8", "replace") for name, value in head.items()}
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if text.get(b"warc-type") == "revisit":
        declared = _fields(block[:http_end]).get(b"content-length", b"0")
        size, digest = int(declared) if declared.isdigit() else 0, text.get(b"warc-payload-digest", "").rpartition(":")[2]
    return text.get(b"warc-type"), text.get(b"warc-record-id"), text.get(b"warc-target-uri"), text.get(b"warc-refers-to"), size, digest, payload


def candidates(parts: Iterator[bytes], keep_payload: bool) -> Iterator[tuple]:
    """(offset, offset of the successor, parsed record) for every place in a file where a record may start.

    Takes the file cut at each MAGIC. Only a candidate that stands where the record before
    it ends keeps its bytes and is parsed; the others are offsets with an empty record, so
    that payloads full of record starts take no memory. A record cut short is left out.
    """
    magic, offset, expected = MAGIC.encode(), -len(MAGIC), 0
    pieces: list[bytes] = []
    missing, head, size, start = 0, {}, 0, -1
    for part in parts:
        end = part.find(b"\r\n\r\n") + 4
        fields = _fields(part[:end]) if offset >= 0 and end >= 4 else {}
        length = fields.get(b"content-length", b"")
        successor = offset + len(magic) + end + int(length) + 4 if length.isdigit() and len(length) < 19 else None
        if successor and offset == expected:
            pieces, head, size, start, expected = [part[end:]], fields, int(length), offset, successor
            missing = size + 4 - len(pieces[0])
        else:
            if successor:
                yield offset, successor, *[None] * 7
            if missing > 0:
                pieces.append(magic + part)
                missing -= len(pieces[-1])
        if pieces and missing <= 0:
            record = _parsed(head, b"".join(pieces)[:size])
            yield start, expected, *record[:6], record[6] if keep_payload else None
            pieces = []
        offset += len(magic) + len(part)


def reachable(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which of the sorted offsets lie on the chain from offset 0, by pointer jumping.

    Every round doubles the reach of all pointers and marks what the marked ones point
    to, so a chain of n records takes log2(n) rounds.
    """
    n = len(offsets)
    jump = np.searchsorted(offsets, successors)
    known = jump < n
    jump[~known | (offsets[np.minimum(jump, n - 1)] != successors)] = n
    jump = np.append(jump, n)
    marked = np.append(offsets == 0, False)
    while True:
        found = marked.copy()
        found[jump[marked]] = True
        found[n] = False
        if (jump == n).all():
            return found[:n]
        marked, jump = found, jump[jump]


_RECORD = "record_type string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """The records of all gzip-compressed archives in a folder: file, start and the parsed record.

    payload_bytes and payload_digest are those of the full payload; a revisit takes
    them from its headers, other records from their bytes. payload is null without
    `keep_payload`. A file that doesn't start with a record gives none.
    """
    parts = spark.read.option("lineSep", MAGIC).option("pathGlobFilter", "*.gz").text(path).select(F.col("_metadata.file_path").alias("file"), encoded(F.col("value")).alias("part"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["start", "successor", *(field.split()[0] for field in _RECORD.split(", "))]
        rest: list[tuple[str, bytes]] = []

        def rows() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                yield from zip(batch.file, batch.part, strict=True)

        def of_file(name: str, first: bytes) -> Iterator[bytes]:
            yield first
            for file, part in stream:
                if file != name:
                    rest.append((file, part))
                    return
                yield part

        stream = rows()
        upcoming = next(stream, None)
        while upcoming:
            name, found, size = upcoming[0], [], 0
            for row in candidates(of_file(*upcoming), keep_payload):
                found.append(row)
                size += len(row[-1] or b"") + 500
                if size > 8 << 20:
                    yield pd.DataFrame(found, columns=columns).assign(file=name)
                    found, size = [], 0
            if found:
                yield pd.DataFrame(found, columns=columns).assign(file=name)
            upcoming = rest.pop() if rest else None

    def chain(links: pd.DataFrame) -> pd.DataFrame:
        links = links.sort_values("start")
        return links[reachable(links.start.to_numpy(), links.successor.to_numpy())]

    found = parts.mapInPandas(parse, f"start long, successor long, {_RECORD}, file string").checkpoint()
    # One file's offsets, 16 bytes for each candidate, are held by one task.
    linked = found.select("file", "start", "successor").groupBy("file").applyInPandas(chain, "file string, start long, successor long")
    return found.join(linked.select("file", "start"), ["file", "start"]).drop("successor")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and read the records back.

    Per page: size and SHA-256 of its payload, whether its record is a response or a
    revisit, and the page that a revisit refers to. The archives are deleted afterwards.
    """
    path = shared_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path, keep_payload=False)
    result = records.select(
        F.regexp_extract("record_id", "<urn:page:(-?[0-9]+)>", 1).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", "<urn:page:(-?[0-9]+)>", 1).cast("long").alias("refers_to"),
    )
    delete_folder(spark, path)
    return result
