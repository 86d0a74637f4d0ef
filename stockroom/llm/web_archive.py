"""Web archives: WARC files with a two-level index of their captures.

Every record is a gzip member of its own, so it can be read alone. The index lists captures by
URL with the host reversed, in compressed blocks; a sparse directory holds the first and
last key of each block. A look-up searches the directory, reads one block, searches that,
and reads the record by its range. Files are written and read by the tasks themselves.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import itertools
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

# Index entries per block at least, and blocks at most. The second bounds the directory,
# which every reading task holds: blocks grow with the archive instead.
BLOCK_ENTRIES = 2000
DIRECTORY_BLOCKS = 100_000
# Payloads below this size are stored again rather than referred to.
LEAST_REVISITED = 100


def capture_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query; scheme and fragment dropped."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").replace("\n", "%0A").replace("\t", "%09")
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}{port}){parts.path or '/'}{query}".replace("\n", "%0A").replace("\t", "%09")


def _file_system(folder: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(folder)


def warc_record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit without."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
    block = head + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {''.join(url.splitlines())}", f"WARC-Payload-Digest: sha256:{digest}",
             f"Payload-Length: {len(payload)}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a compressed record."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", block_entries: int = BLOCK_ENTRIES) -> None:
    """Write every page as a record under ``folder`` and index the captures.

    ``folder`` must be one that all executors reach. Of pages with equal payloads of at least
    100 bytes, that with the least id is stored and the others refer to it. A null page is an
    empty payload, a null URL an empty one; rows that repeat the least id are stored each. A task
    that runs twice leaves a file that no index entry names.
    """
    spark = pages.sparkSession
    html = F.coalesce(pages[html_col], F.lit(""))
    rows = pages.select(pages[id_col].alias("id"), F.coalesce(pages[url_col], F.lit("")).alias("url"),
                        html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = rows.filter(F.octet_length("html") >= LEAST_REVISITED)
    first = large.groupBy("digest").agg(F.min("id").alias("first"))
    rows = rows.join(first, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "html", "digest",
        F.when(F.col("id") != F.col("first"), F.col("first").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        begun = next(batches, None)
        if begun is None:
            return
        context = TaskContext.get()
        name = f"pages-{context.partitionId():05d}-{context.taskAttemptId()}.warc.gz"
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        place = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in itertools.chain([begun], batches):
                entries = []
                for row in batch.to_pylist():
                    record = warc_record(str(row["id"]), row["url"], row["html"].encode(), row["digest"], row["refers_to"])
                    out.write(record)
                    entries.append((capture_key(row["url"]), name, place, len(record)))
                    place += len(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*entries, strict=True)], names=["key", "file", "offset", "length"])

    captures = rows.mapInArrow(write, "key string, file string, offset long, length long")
    captures.write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    per_block = max(block_entries, -(-captures.count() // DIRECTORY_BLOCKS))

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        name = f"index-{context.partitionId():05d}-{context.taskAttemptId()}.gz"
        entries = (row for batch in batches for row in batch.to_pylist())
        first_entry = next(entries, None)
        if first_entry is None:
            return
        system, root = _file_system(folder)
        entries, place = itertools.chain([first_entry], entries), 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            while block := list(itertools.islice(entries, per_block)):
                lines = "\n".join(f"{e['key']}\t{e['file']}\t{e['offset']}\t{e['length']}" for e in block)
                packed = zlib.compress(lines.encode())
                out.write(packed)
                yield pa.RecordBatch.from_pydict({
                    "first": [block[0]["key"]], "last": [block[-1]["key"]], "file": [name],
                    "offset": [place], "length": [len(packed)]})
                place += len(packed)

    # File and offset break ties, so captures of one URL can fill many blocks and tasks.
    (captures.sort("key", "file", "offset")
     .mapInArrow(write_blocks, "first string, last string, file string, offset long, length long")
     .write.parquet(f"{folder}/directory"))


def look_up(spark: SparkSession, folder: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """All captures of the given URLs, each once, however often a URL is asked for.

    Returns ``id``, ``url``, ``payload`` (null for a revisit), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``; ids are text. Payloads are checked
    against their digests. URLs that were not captured give no rows.
    """
    directory = spark.read.parquet(f"{folder}/directory").toPandas().sort_values(["first", "last", "file", "offset"])
    blocks = spark.sparkContext.broadcast({c: directory[c].tolist() for c in directory})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = blocks.value["first"], blocks.value["last"]
        for batch in batches:
            found = [(b, key) for key in {capture_key(u) for u in batch.column(0).to_pylist()}
                     for b in range(bisect.bisect_left(last, key), bisect.bisect_right(first, key))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                names=["block", "key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        asked = ((r["block"], r["key"]) for batch in batches for r in batch.to_pylist())
        for block, keys in itertools.groupby(asked, key=lambda a: a[0]):
            at = {c: values[block] for c, values in blocks.value.items()}
            with system.open_input_file(f"{root}/{at['file']}") as file:
                lines = zlib.decompress(file.read_at(at["length"], at["offset"])).decode().split("\n")
            wanted = []
            for _, key in keys:
                start = bisect.bisect_left(lines, key, key=lambda line: line.split("\t", 1)[0])
                for line in itertools.islice(lines, start, None):
                    if not line.startswith(f"{key}\t"):
                        break
                    wanted.append(line)
            places = sorted((f, int(o), int(n)) for _, f, o, n in (w.split("\t") for w in wanted))
            for name, records in itertools.groupby(places, key=lambda p: p[0]):
                with system.open_input_file(f"{root}/{name}") as file:
                    while some := list(itertools.islice(records, 200)):
                        yield _captures(file.read_at(n, o) for _, o, n in some)

    kind = ("id string, url string, payload binary, payload_bytes long, payload_digest string, "
            "record_type string, refers_to string")
    return (urls.select(F.coalesce(urls[url_col], F.lit(""))).mapInArrow(place, "block long, key string")
            .distinct().repartition("block").sortWithinPartitions("block", "key").mapInArrow(read, kind))


def _captures(members: Iterator[bytes]) -> pa.RecordBatch:
    rows = []
    for member in members:
        fields, payload = parse_record(member)
        stored = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if stored and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        refers = fields.get("WARC-Refers-To")
        rows.append((fields["WARC-Record-ID"][10:-1], fields["WARC-Target-URI"], payload if stored else None,
                     int(fields["Payload-Length"]), digest, fields["WARC-Type"], refers and refers[10:-1]))
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
        names=["id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])
