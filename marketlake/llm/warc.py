"""Web pages as WARC archives with a two-level capture index.

Each record is a gzip member of its own, so one can be read without its file.
The capture index lists where every record lies, sorted by the URL's key (host
reversed, then path) and packed into compressed blocks. A small directory holds
the first key and page of each block. A lookup finds its block there by binary
search, its line in that block in the same way, and then reads only the record's
bytes, so many captures of one URL cost no more than those of many.

Files go through Arrow's file systems, so the folder can be local or in an
object store, as long as every worker reaches it. A task that runs again writes
new files, and only the files of finished tasks are in the index.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_LINES = 2000
MOST_BLOCKS = 500_000  # larger archives get larger blocks, so the directory stays small enough to send to every task
SLICE = 500
FILE_BYTES = 256 << 20
READ_BYTES = 8 << 20  # compressed records that one task reads back
LEAST_SHARED = 100  # payloads below this size are never stored by reference
REPEATED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the standard's name for revisits of an equal payload
WRITTEN_AT = "2025-01-01T00:00:00Z"
LINE = "key string, page_id long, file string, at long, size long"
ENTRY = "first_key string, first_page long, file string, at long, size long"
CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that the pages of a site lie together; white space would end the key."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return re.sub(r"\s", "%20", url.lower())
    return re.sub(r"\s", "%20", f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response, or a revisit without payload that names the response it repeats."""
    kind, body = ("revisit", b"") if refers_to is not None else ("response", payload)
    record_id = f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", WRITTEN_AT),
        ("WARC-Target-URI", re.sub(r"[\r\n]", "%0A", url or "")), ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("X-Payload-Length", len(payload)), ("Content-Type", "text/html"), ("Content-Length", len(body)),
    ]
    if refers_to is not None:
        fields[2:2] = [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REPEATED)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record; fails if it isn't whole."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if version != "WARC/1.1" or rest[size:] != b"\r\n\r\n":
        raise ValueError("broken WARC record")
    return fields, rest[:size]


def page_number(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def with_originals(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, digest and refers_to, the smallest page_id with the same payload, on all but that page."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", later.alias("refers_to"))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE).to_pylist()


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of a schema whose types are string and long."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, fields)], names=[n for n, _ in fields])


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row (page_id, url, html) into a new folder and returns the index's directory.

    Null pages have an empty payload. Of equal payloads of at least 100 bytes
    the one with the smallest page_id is stored; rows that repeat that id are
    stored too. Rows without a page_id are always stored. ``folder`` must be
    reached by all workers.
    """
    system, path = store(folder)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for rows in rows_of(batches):
            lines = []
            for row in rows:
                if out is None or out.at > FILE_BYTES:
                    if out:
                        out.close()
                    out = Members(folder, "warc")
                place = out.add(record(row["page_id"], row["url"], row["payload"].encode(), row["digest"], row["refers_to"]))
                lines.append((url_key(row["url"]), row["page_id"], *place))
            yield table(lines, LINE)
        if out:
            out.close()

    lines = posixpath.join(folder, "lines")
    with_originals(pages).mapInArrow(write, LINE).write.parquet(lines)
    return write_index(pages.sparkSession.read.parquet(lines), folder)


def write_index(lines: DataFrame, folder: str) -> DataFrame:
    """Packs sorted index lines into compressed blocks; returns and keeps the directory: first_key, first_page, file, at and size of each."""
    length = max(BLOCK_LINES, lines.count() // MOST_BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = Members(folder, "index"), []
        for rows in rows_of(batches):
            held += rows
            while len(held) >= length:
                yield table([block(out, held[:length])], ENTRY)
                held = held[length:]
        if held:
            yield table([block(out, held)], ENTRY)
        out.close()

    directory = posixpath.join(folder, "directory")
    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(pack, ENTRY).write.parquet(directory)
    return lines.sparkSession.read.parquet(directory)


def block(out: Members, rows: list[dict]) -> tuple:
    lines = [" ".join("-" if x is None else str(x) for x in row.values()) for row in rows]
    return (rows[0]["key"], rows[0]["page_id"], *out.add("\n".join(lines).encode()))


def place(key: str, page_id: int | None) -> tuple[str, bool, int]:
    """Sorts as the index does: by key, then page, missing ones first."""
    return key, page_id is not None, page_id or 0


def index_lines(data: bytes) -> tuple[list[tuple], list[list[str]]]:
    """The places of a block's lines, and for each the file, start and size of its record."""
    lines = [line.split(" ") for line in data.decode().split("\n")]
    return [place(key, None if page == "-" else int(page)) for key, page, *_ in lines], [line[2:] for line in lines]


def read_captures(asked: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """The captures of the asked pages (page_id, url), read from the archive.

    A revisit has the size and digest of the payload it repeats, and no payload.
    Pages that the archive lacks are left out. Asked rows count once.
    """
    # At most MOST_BLOCKS entries and one for each task that wrote the index.
    found = [(place(e.first_key, e.first_page), e.file, e.at, e.size) for e in directory.collect()]
    entries = asked.sparkSession.sparkContext.broadcast(sorted(found))
    key = F.udf(lambda url: url_key(url), "string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, files = entries.value, Reader(folder)
        firsts, last, places, records = [b[0] for b in blocks], -1, [], []
        for rows in rows_of(batches):
            found = []
            for row in rows:
                wanted = place(row["key"], row["page_id"])
                at = max(0, bisect_left(firsts, wanted) - 1)
                while at < len(blocks) and firsts[at] <= wanted:
                    if at != last:
                        last, (places, records) = at, index_lines(files.read(*blocks[at][1:]))
                    for name, start, size in records[bisect_left(places, wanted) : bisect_right(places, wanted)]:
                        found.append(capture(files.read(name, int(start), int(size))))
                    at += 1
            yield table(found, CAPTURE)

    keyed = asked.select(F.col("page_id").cast("long"), key("url").alias("key")).distinct()
    size = asked.sparkSession.read.parquet(posixpath.join(folder, "lines")).agg(F.sum("size")).first()[0] or 0
    return keyed.repartitionByRange(1 + size // READ_BYTES, "key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(read, CAPTURE)


def capture(data: bytes) -> tuple:
    fields, payload = parse(data)
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("a payload differs from its digest")
    return (page_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), digest, kind,
            page_number(fields.get("WARC-Refers-To")), payload.decode() if kind == "response" else None)


class Members:
    """A new file of gzip members."""

    def __init__(self, folder: str, kind: str):
        system, path = store(folder)
        self.name, self.at = f"{kind}-{uuid.uuid4().hex}.gz", 0
        self.out = system.open_output_stream(posixpath.join(path, self.name), compression=None)

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Appends a member; returns its file, place and size."""
        packed = gzip.compress(data, 5, mtime=0)
        self.out.write(packed)
        self.at += len(packed)
        return self.name, self.at - len(packed), len(packed)

    def close(self) -> None:
        self.out.close()


class Reader:
    """Range reads from the files of one archive, the last of each kind kept open."""

    def __init__(self, folder: str):
        self.system, self.path = store(folder)
        self.open: dict[str, tuple[str, object]] = {}

    def read(self, name: str, at: int, size: int) -> bytes:
        kind = name.split("-")[0]
        if self.open.get(kind, ("",))[0] != name:
            if kind in self.open:
                self.open[kind][1].close()
            self.open[kind] = (name, self.system.open_input_file(posixpath.join(self.path, name)))
        return gzip.decompress(self.open[kind][1].read_at(size, at))
