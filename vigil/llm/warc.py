"""WARC archives written from pages and read back as a table of chunks.

Pages become WARC 1.1 response records; a page whose payload another record
already holds becomes a revisit record that refers to it. Each task streams its
records into one gzip archive (one member for a record, as archive tools
expect) under a name no other attempt uses, and only the archives that the
written manifest lists are ever read, so a lost executor leaves nothing behind
that counts.

Reading gives one row for each chunk of a record, with the digest of the
payload up to there. However large a payload is, no more than one chunk of it is
in memory.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import delete_at_exit, materialize, run_dir

CHUNK_BYTES = 1 << 20
#: Payloads below this size are always stored, never revisited.
LEAST_SHARED_BYTES = 1000
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, page_id long, chunk_no int, "
          "chunk binary, digest_so_far string, bytes_so_far long, full_bytes long, full_digest string, last boolean")
_CHUNK_SCHEMA = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                           ("page_id", pa.int64()), ("chunk_no", pa.int32()), ("chunk", pa.binary()), ("digest_so_far", pa.string()),
                           ("bytes_so_far", pa.int64()), ("full_bytes", pa.int64()), ("full_digest", pa.string()), ("last", pa.bool_())])


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that tasks reach the file system that Spark means."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()
    return "file:///" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri


def _clean(value: str | None) -> str:
    """A header value on one line."""
    return " ".join((value or "").split())


def with_record_types(pages: DataFrame) -> DataFrame:
    """Add payload size and digest, and for a repeated payload the page that holds it (``holder``).

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes the one with the largest id is the holder;
    rows repeated with that id are all stored. The groups are combined before the shuffle and only those with several
    pages are joined back. Other columns of ``pages`` than ``page_id``, ``url`` and ``html`` are left out.
    """
    keyed = (pages.select("page_id", "url", "html").withColumn("payload", F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
             .withColumns({"full_bytes": F.length("payload").cast("long"), "full_digest": F.sha1("payload")}))
    groups = (keyed.where(F.col("full_bytes") >= LEAST_SHARED_BYTES).groupBy("full_digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    groups = materialize(groups, "repeated-payloads")
    return keyed.join(groups, "full_digest", "left")


def _record(page_id, url, payload, full_bytes, full_digest, holder) -> Iterator[bytes]:
    revisit = holder is not None and holder != page_id
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {full_bytes}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {_clean(url)}", f"WARC-Payload-Digest: sha1:{full_digest}",
             "Content-Type: application/http; msgtype=response", f"Page-ID: {'' if page_id is None else page_id}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Page-Refers-To: {holder}"]
    lines.append(f"Content-Length: {len(http) + (0 if revisit else full_bytes)}")
    yield "\r\n".join(lines).encode() + b"\r\n\r\n" + http
    if not revisit:
        view = memoryview(payload)
        for at in range(0, full_bytes, CHUNK_BYTES):
            yield view[at: at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` to gzip archives in a new ``folder``; returns the manifest ``path, records``."""
    root = _qualified(pages.sparkSession, folder)

    def run(batches):
        store, base = _file_system(root)
        store.create_dir(base, recursive=True)
        name, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for b in batches:
                for row in zip(*b.columns, strict=True):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    page_id, url, payload, full_bytes, digest, holder = row
                    for part in _record(page_id.as_py(), url.as_py(), payload.as_buffer(), full_bytes.as_py(), digest.as_py(), holder.as_py()):
                        out.write(packer.compress(part))
                    out.write(packer.flush())
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [root + name.removeprefix(base)], "records": [count]})

    rows = with_record_types(pages).select(F.col("page_id").cast("long"), "url", "payload", "full_bytes", "full_digest", F.col("holder").cast("long"))
    return materialize(rows.mapInArrow(run, "path string, records long").where("records > 0"), "archive-manifest")


class _Bytes:
    """Decompressed bytes of an archive, taken in bounded pieces."""

    def __init__(self, stream):
        self.stream, self.packed, self.ready, self.unpacker = stream, b"", bytearray(), zlib.decompressobj(31)

    def more(self) -> bool:
        if not self.packed:
            self.packed = self.stream.read(1 << 18)
            if not self.packed:
                return False
        if self.unpacker.eof:
            self.unpacker = zlib.decompressobj(31)
        self.ready += self.unpacker.decompress(self.packed, CHUNK_BYTES)
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to ``mark``, which is dropped; None at the end of the archive."""
        while (at := self.ready.find(mark)) < 0:
            if not self.more():
                return None
        out = bytes(self.ready[:at])
        del self.ready[: at + len(mark)]
        return out

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self.more():
                raise ValueError("the archive ends inside a record")
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def record_chunks(stream) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for every record of one archive; a record without payload has one empty chunk."""
    source = _Bytes(stream)
    while (head := source.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
        http = source.until(b"\r\n\r\n")
        left = int(fields["Content-Length"]) - len(http) - 4
        sizes = [line.split(b": ")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length: ")]
        page_id, refers_to = fields.get("Page-ID", "").strip(), fields.get("Page-Refers-To")
        digest, done, k = hashlib.sha1(), 0, 0
        while True:
            chunk = source.take(min(CHUNK_BYTES, left - done))
            digest.update(chunk)
            done += len(chunk)
            yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), refers_to, int(page_id) if page_id else None, k,
                   chunk, digest.hexdigest(), done, int(sizes[0]) if sizes else done, fields["WARC-Payload-Digest"].removeprefix("sha1:"), done == left)
            k += 1
            if done == left:
                break
        source.take(4)


def read_archives(manifest: DataFrame) -> DataFrame:
    """The chunked record table of the archives in ``manifest``."""

    def run(batches):
        for b in batches:
            for path in b.column(0).to_pylist():
                store, name = _file_system(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for row in record_chunks(stream):
                        rows.append(row)
                        held += len(row[6]) + 500
                        if held > 4 * CHUNK_BYTES:
                            yield _chunk_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _chunk_batch(rows)

    tasks = max(1, manifest.count())
    return manifest.select("path").repartition(tasks).mapInArrow(run, CHUNKS)


def _chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _CHUNK_SCHEMA, strict=True)], schema=_CHUNK_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read them back, and report each page's record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. For a response, size and digest are
    those of the bytes read; a revisit states those of the payload it refers to. A null page is an empty payload.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "archives")
    manifest = write_archives(pages, folder)
    delete_at_exit(spark, folder)
    stored = F.col("record_type") == "response"
    return read_archives(manifest).where("last").select(
        "page_id", F.when(stored, F.col("bytes_so_far")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("full_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
