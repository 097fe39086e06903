"""Writing pages as WARC archives, and reading them back.

Pages are sorted by id into shards of about equal size, and each shard is
written by one task as compressed files that roll over at a set size. A file is
written under a temporary name and renamed when it is whole; the manifest,
which the job commits last, lists the files that count. Shard borders depend on
the pages alone, so a rerun or a retried task writes the same files again.

Pages with equal content are stored once: the page with the largest id holds it
as a ``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Stretches of ids whose bytes are summed to find shard borders, at most.
STRETCHES = 1 << 14
#: Every page gets this date, so that archives don't depend on the clock.
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
_URL_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64 << 20,
                   roll_bytes: int = 32 << 20, least_revisit: int = 0) -> DataFrame:
    """Write a record for every page to new files in ``folder``; return the manifest.

    ``pages`` needs an integer ``page_id``, ``url`` and ``html``; other columns
    are ignored. The payload is the html in UTF-8, empty for null. Payloads
    shorter than ``least_revisit`` bytes are always stored in full. Rows that
    repeat a ``page_id`` get a record each, under the same record id; a page
    without url is filed under ``about:blank``.

    ``folder`` must be reachable from every executor under the same URL. The
    manifest has a row for each file: ``path``, ``records`` and ``bytes``.
    """
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = ((high or 0) - (low or 0)) // STRETCHES + 1
    stretch = F.floor((F.col("page_id") - F.lit(low or 0)) / width).alias("stretch")
    so_far = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shards = (pages.groupBy(stretch).agg(F.sum(F.octet_length("html") + 500).alias("bytes"))
              .select("stretch", F.floor(F.coalesce(F.sum("bytes").over(so_far), F.lit(0)) / shard_bytes)
                      .cast("int").alias("shard"))).collect()  # at most STRETCHES rows
    shard_of = pages.sparkSession.createDataFrame(shards, "stretch long, shard int")

    holders = pages.where(F.octet_length("html") >= least_revisit).groupBy("digest").agg(
        F.max("page_id").alias("holder"))
    # Only ids and digests are matched; what is found meets the html where it is sorted.
    found = (pages.select("page_id", "digest").distinct().join(holders, "digest")
             .where("page_id < holder").select("page_id", "digest", "holder"))
    rows = (pages.withColumn("holder", F.lit(None).cast("long"))
            .unionByName(found, allowMissingColumns=True)
            .withColumn("stretch", stretch).join(F.broadcast(shard_of), "stretch")
            .repartitionById(max((row.shard for row in shards), default=0) + 1, F.col("shard"))
            .sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url"))
    written = rows.select("shard", "page_id", "url", "html", "digest", "holder").mapInArrow(
        lambda batches: _write(batches, folder, roll_bytes), "path string, records long, bytes long")
    written.write.json(f"{folder}/manifest")
    return pages.sparkSession.read.schema("path string, records long, bytes long").json(f"{folder}/manifest")


def _write(batches: Iterable[pa.RecordBatch], folder: str, roll_bytes: int) -> Iterator[pa.RecordBatch]:
    file, holder = None, (None, None, None)
    for batch in batches:
        for row in batch.to_pylist():
            key = row["page_id"], row["digest"]
            if row["html"] is None:
                holder = *key, row["holder"]
                continue
            if file and (file.shard != row["shard"] or file.size >= roll_bytes):
                yield file.commit()
                file = ArchiveFile(folder, row["shard"], file.number + 1 if file.shard == row["shard"] else 0)
            file = file or ArchiveFile(folder, row["shard"], 0)
            file.add(row["page_id"], row["url"], row["html"].encode(), holder[2] if holder[:2] == key else None)
    if file:
        yield file.commit()


class ArchiveFile:
    """One compressed archive, written under a temporary name until it is whole."""

    def __init__(self, folder: str, shard: int, number: int):
        self.shard, self.number, self.size, self.records = shard, number, 0, 0
        self.url = f"{folder}/pages-{shard:06d}-{number:05d}.warc.gz"
        self.system, self.path = _open_folder(self.url)
        self.temporary = f"{self.path}.{os.getpid()}-{os.urandom(4).hex()}.tmp"
        self.system.create_dir(os.path.dirname(self.path))
        self.stream = self.system.open_output_stream(self.temporary, compression=None)
        self._record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:shard:{shard}:{number}>"),
                      ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")

    def add(self, page_id: int, url: str | None, payload: bytes, holder: int | None) -> None:
        http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        revisit = [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{holder}>")]
        self._record([
            ("WARC-Type", "response" if holder is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Target-URI", quote(url or "about:blank", safe=_URL_CHARACTERS)),
            ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
            *([] if holder is None else revisit),
            ("Content-Type", "application/http;msgtype=response")], http + payload * (holder is None))
        self.records += 1

    def _record(self, headers: list[tuple[str, str]], block: bytes) -> None:
        headers = [*headers, ("WARC-Date", DATE), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
                   ("Content-Length", str(len(block)))]
        head = "".join(f"{name}: {value}\r\n" for name, value in headers)
        member = zlib.compress(b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (head.encode(), block), wbits=31)
        self.stream.write(member)
        self.size += len(member)

    def commit(self) -> pa.RecordBatch:
        self.stream.close()
        self.system.move(self.temporary, self.path)
        return pa.RecordBatch.from_pylist([{"path": self.url, "records": self.records, "bytes": self.size}])


def digest(content: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of all archives in the folder's manifest, one row each:
    ``page_id``, ``url``, ``record_type``, ``refers_to`` (null unless a revisit),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload``
    (null for a revisit). Stored digests are checked; a damaged file fails."""
    files = spark.read.schema("path string, bytes long").json(f"{folder}/manifest")

    def read(batches):
        for batch in batches:
            for url in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in page_records(url):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return files.select("path").repartition("path").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())])


def page_records(url: str) -> Iterator[dict]:
    """The pages in one archive, record by record."""
    for record in _members(url):
        head, _, block = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = block[:int(headers["Content-Length"])]
        if headers["WARC-Type"] == "warcinfo":
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers["WARC-Type"] == "revisit"
        stored = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}" or not revisit and digest(payload) != stored:
            raise ValueError(f"{url}: a digest of {headers['WARC-Record-ID']} does not match")
        page = lambda name: int(headers[name].strip("<>").rpartition(":")[2])
        yield {"page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"],
               "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None,
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
               "payload_digest": stored, "payload": None if revisit else payload}


def _members(url: str) -> Iterator[bytes]:
    """The decompressed members of a gzip file; one is held at a time."""
    system, path = _open_folder(url)
    with system.open_input_stream(path, compression=None) as stream:
        rest = stream.read(1 << 20)
        while rest:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                if not rest:
                    raise ValueError(f"{url} is cut off")
                parts.append(member.decompress(rest))
                rest = member.unused_data or stream.read(1 << 20)
            yield b"".join(parts)


def _open_folder(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URL, and the path in it; Spark writes file:/x for file:///x."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", url))
