"""Writing pages as WARC archives, and reading archives of any size by byte ranges.

Each record is a gzip member of its own. A reading task takes a byte range: it looks for the gzip magic,
decodes the start of each candidate and accepts it if a WARC header follows, since the magic also turns up
inside compressed data. It owns every record that starts in its range and reads on past the range's end to
finish the last one.

Pages with equal payloads are stored once: that with the largest key is the response, the others are
revisits of it. A NULL payload is empty. Archives are read and written through Arrow's file systems, so the
folder can be local, shared or in an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.text import whole_text

MAGIC = b"\x1f\x8b\x08"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RANGE = 8 << 20
STEP = 64 << 10
#: Most tasks that read archives; beyond it, tasks take several ranges one after the other.
MOST_TASKS = 100_000
RECORD = ("record_id string, uri string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One gzip member with the given header fields; line breaks in values are percent-encoded."""
    lines = [f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
             for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_originals(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest key with an equal payload, NULL where that is the row's own.

    Payloads of fewer than ``least_bytes`` bytes are never revisits.
    """
    text = whole_text(F.col(payload))
    keyed = pages.withColumn("_sha", F.sha2(text, 256))
    copies = (keyed.where(F.octet_length(text) >= least_bytes).groupBy("_sha")
              .agg(F.max(key).alias("_largest"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return (keyed.join(copies, "_sha", "left")
            .withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("_largest")), F.col("_largest")))
            .drop("_sha", "_largest"))


def write_archives(pages: DataFrame, key: str, uri: str, payload: str, folder: str) -> DataFrame:
    """Write one archive per task from ``pages`` with ``refers_to``; returns (path, size) of each.

    Names are new for every attempt, and only the archives of finished tasks are returned.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for record_id, address, text, original in batch.itertuples(index=False):
                    body = (text or "").encode()
                    fields = {"WARC-Record-ID": record_id and f"<urn:page:{record_id}>", "WARC-Target-URI": address,
                              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{sha1_base32(body)}",
                              "Content-Type": "application/http;msgtype=response"}
                    if original is None:
                        made = record({"WARC-Type": "response", **fields}, HTTP + body)
                    else:
                        made = record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{original}>",
                                       "X-Payload-Length": str(len(body))}, HTTP)
                    size += out.write(made)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    rows = pages.select(F.col(key).cast("string"), uri, payload, F.col("refers_to").cast("string"))
    return rows.mapInPandas(write, "path string, size long").checkpoint()


class _Range:
    """Bytes of a file from ``start`` on, read ahead as they are asked for."""

    def __init__(self, file, start: int, length: int):
        self.file, self.start, self.held = file, start, file.read_at(length, start)

    def at(self, place: int, length: int = STEP) -> bytes:
        if place + length > len(self.held):
            self.held += self.file.read_at(length + STEP, self.start + len(self.held))
        return self.held[place:place + length]


def member(source: _Range, place: int) -> tuple[bytes, int] | None:
    """The decoded record that starts at ``place`` and where it ends, or None if none starts there."""
    decoder, parts, at = zlib.decompressobj(31), [], place
    try:
        while not decoder.eof:
            chunk = source.at(at)
            if not chunk:
                return None
            parts.append(decoder.decompress(chunk))
            at += len(chunk)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(decoder.unused_data)


def parse(raw: bytes) -> tuple:
    """The columns of :data:`RECORD` of a decoded record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    _, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, stated = fields.get("WARC-Type"), fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    revisit = kind == "revisit"

    def bare(name: str) -> str | None:
        return fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None

    return (bare("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, bare("WARC-Refers-To"),
            int(fields["X-Payload-Length"]) if revisit else len(payload),
            stated if revisit else sha1_base32(payload), None if revisit else payload)


def read_archives(archives: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """The records of the archives (path, size), with the columns of :data:`RECORD`."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for batch in batches for row in batch.itertuples(index=False)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                source, at, found = _Range(file, start, range_bytes + len(MAGIC) - 1), 0, []
                while (at := source.held.find(MAGIC, at)) >= 0 and at < range_bytes:
                    if (hit := member(source, at)) is None:
                        at += 1
                        continue
                    found.append(parse(hit[0]))
                    at = hit[1]
                    if len(found) == 1000:
                        yield pd.DataFrame(found, columns=names)
                        found = []
                yield pd.DataFrame(found, columns=names)

    names = [field.split()[0] for field in RECORD.split(", ")]
    ranges = archives.where("size > 0").select("path", F.explode_outer(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # The rows that name ranges are tiny: without a number, adaptive execution would give them all to one task.
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    return ranges.repartition(tasks, "path", "start").mapInPandas(read, RECORD)
