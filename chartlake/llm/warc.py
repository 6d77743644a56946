"""Web archives: write pages as WARC records, normalise and read them.

Crawls often come as one gzip stream for a whole file, which can only be read from its start.
The normaliser inflates such a stream once, writes every record again as a gzip member of its own
and puts an index of the members beside the archive, so that a reader can seek to any record.

Archives lie in a folder that all nodes share and that pyarrow can open (``file``, ``hdfs``, ``s3``,
``gs``).  Every attempt of a task writes files of its own, and only those of the successful attempt are passed on.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.staging import broadcast_if_small, staged
from chartlake.operators.models import salted_left_join

#: Payload bytes after which a task starts the next archive.
ARCHIVE_BYTES = 64_000_000
#: Bytes read and inflated at a time.
READ_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP, _END = 31, b"\r\n\r\n"


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to``: the smallest page with an equal payload of at
    least ``min_bytes`` bytes, NULL for that page itself."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    digests = digests.where(F.col("bytes") >= min_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Some payloads, such as the empty page, are very frequent; the join spreads their pages over several tasks.
    same = salted_left_join(digests, first.select("digest", "refers_to"), ["digest"])
    revisits = staged(same.where("page_id > refers_to").select("page_id", "refers_to").distinct(), "revisits")
    return pages.select("page_id", "url", "html").join(broadcast_if_small(revisits), "page_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages (page_id, url, html, refers_to)`` as WARC files of one gzip stream each;
    returns their ``path``.  A page that refers to another is a revisit record without payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, size = None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path, size, stream = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, zlib.compressobj(1, wbits=_GZIP)
                    out = store.open_output_stream(path, compression=None)
                record = _record(*(value.as_py() for value in row))
                out.write(stream.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(stream.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    _make(folder)
    return staged(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites each archive in ``archives (path)`` with a gzip member for every record.

    Returns ``path`` and ``records``.  The index beside each archive (``<path>.index``) has a line for each record:
    its offset, its length and its record id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for source in batch.column("path").to_pylist():
                path, offset, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                with (store.open_input_stream(source, compression=None) as archive,
                      store.open_output_stream(path, compression=None) as out,
                      store.open_output_stream(f"{path}.index", compression=None) as index):
                    for record in records_of(archive):
                        member = zlib.compress(record, 1, wbits=_GZIP)
                        out.write(member)
                        index.write(b"%d %d %s\n" % (offset, len(member), _fields(record)[0][b"WARC-Record-ID"]))
                        offset, records = offset + len(member), records + 1
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    _make(folder)
    return staged(_spread(archives).mapInArrow(run, "path string, records long"), "normalised")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every
    record in normalised archives (``path``), read member by member through their index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{path}.index", compression=None) as index:
                    lines = index.read().splitlines()
                with store.open_input_file(path) as archive:
                    rows = []
                    for offset, length, _ in (line.split(b" ", 2) for line in lines):
                        archive.seek(int(offset))
                        rows.append(_page(zlib.decompress(archive.read(int(length)), wbits=_GZIP)))
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return _spread(archives.select("path")).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def inflated(archive) -> Iterator[bytes]:
    """The contents of a gzip file in pieces of at most ``READ_BYTES``, however well they were compressed."""
    inflate, data = zlib.decompressobj(_GZIP), archive.read(READ_BYTES)
    while data or not inflate.eof:
        piece = inflate.decompress(data, READ_BYTES)
        yield piece
        data = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
        if not data:
            data = archive.read(READ_BYTES)
            if not data and (inflate.eof or not piece):
                return
        if inflate.eof:
            inflate = zlib.decompressobj(_GZIP)


def records_of(archive) -> Iterator[bytes]:
    """The records of a gzip file of any number of members, inflated piece by piece."""
    held, need = bytearray(), 0
    for piece in inflated(archive):
        held += piece
        start = 0
        while len(held) - start >= need and (head := held.find(_END, start)) >= 0:
            fields, _ = _fields(bytes(held[start : head + 4]))
            need = head + 8 - start + int(fields[b"Content-Length"])
            if len(held) - start < need:
                break
            yield bytes(held[start : start + need])
            start, need = start + need, 0
        del held[:start]
    if held:
        raise EOFError("the archive ends within a record")


def _spread(archives: DataFrame) -> DataFrame:
    """One archive for each task."""
    return archives.repartition(max(archives.count(), 1))


def _make(folder: str) -> None:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    payload = (html or "").encode("utf-8", "surrogatepass")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _urn(page_id), "WARC-Date": DATE,
              "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + _END


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: bytes | None) -> int | None:
    number = (urn or b"").strip(b"<>").rpartition(b":")[2]
    return int(number) if number else None


def _fields(head: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """The named fields up to the first empty line, and what follows it."""
    lines, _, rest = head.partition(_END)
    return dict(line.split(b": ", 1) for line in lines.split(b"\r\n")[1:]), rest


def _page(record: bytes) -> dict:
    fields, block = _fields(record)
    response, payload = _fields(block)
    size, kind = int(response[b"Content-Length"]), fields[b"WARC-Type"].decode()
    digest = fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    if kind == "response" and _digest(payload[:size]) != digest:
        raise ValueError(f"the payload of {fields[b'WARC-Record-ID'].decode()} does not match its digest")
    return {"page_id": _page_id(fields[b"WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": _page_id(fields.get(b"WARC-Refers-To"))}
