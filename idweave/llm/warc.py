"""Web archives: WARC files written from a table, and read back even if damaged.

Records are gzip members of their own, as crawlers write them.  The reader
checks each record: its compression, headers, length and digests.  Where a
check fails it searches for the next place that may begin a record, a gzip
member or a version line, and goes on with the first that passes all checks.
The bytes in between are reported as a gap, so nothing is lost in silence.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.text import cut
from idweave.operators.joins import broadcast_if_small

FILE_BYTES = 1 << 30  # a task begins a new file beyond this size
BATCH_BYTES = 16 << 20  # payloads that go to Spark at a time
CHUNK = 1 << 20
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "path string, records long, bytes long"
RECORDS = ("path string, offset long, length long, problem string, record_type string, record_id string, "
           "refers_to string, uri string, payload_digest string, payload_bytes long, payload binary")
_READ = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("uri", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(record_id, uri, payload, payload_digest, payload_bytes, refers_to) for :func:`write_archives`.

    ``records`` holds ``record_id``, ``uri`` and a binary ``payload``, where
    null counts as empty.  Of equal payloads of ``least_bytes`` or more, the
    least id keeps its payload and the others refer to it.  Rows that repeat
    the least id keep theirs too.
    """
    payload = F.coalesce("payload", F.lit(b""))
    keyed = records.select("record_id", "uri", payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                           F.octet_length(payload).cast("long").alias("payload_bytes"),
                           F.xxhash64(payload).alias("check"))
    same = ["payload_digest", "payload_bytes", "check"]  # SHA-1 alone can be made to agree
    shared = (keyed.where(F.col("payload_bytes") >= least_bytes).groupBy(*same)
              .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = F.col("first").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first"))
    return keyed.join(broadcast_if_small(cut(shared)), same, "left").select(
        "record_id", "uri", F.when(~revisits, F.col("payload")).alias("payload"), "payload_digest",
        "payload_bytes", F.when(revisits, F.col("first")).alias("refers_to"))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record(row: dict, date: str) -> bytes:
    """One record, not compressed."""
    payload = row["payload"]
    body = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % row["payload_bytes"]) + (payload or b"")
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _name(row["record_id"]), "WARC-Date": date,
        "WARC-Target-URI": row["uri"] and quote(row["uri"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": _name(row["refers_to"]), "WARC-Profile": None if payload is not None else SAME_PAYLOAD,
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(row["payload_digest"])),
        "WARC-Block-Digest": "sha1:" + _base32(hashlib.sha1(body).digest()),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def _name(record_id: str | None) -> str | None:
    return None if record_id is None else f"<urn:record:{quote(record_id, safe='')}>"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`mark_revisits` into ``folder``; (path, records, bytes) of each file.

    Every attempt of a task writes files of its own, and only those of
    attempts that ended are listed, so a lost executor leaves no half file
    behind in the result.  ``folder`` must be one that all executors share.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, len(batch), 100)
                for row in batch.slice(part, 100).to_pylist())
        row = next(rows, None)
        system, root = _opened(folder)
        system.create_dir(root, recursive=True)
        while row is not None:
            name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and size < FILE_BYTES:
                    member = zlib.compressobj(4, wbits=31)
                    data = member.compress(_record(row, date)) + member.flush()
                    out.write(data)
                    count, size, row = count + 1, size + len(data), next(rows, None)
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": count, "bytes": size}])

    texts = records.withColumns({c: F.col(c).cast("string") for c in ("record_id", "refers_to", "uri")})
    return cut(texts.mapInArrow(write, FILES))


class Damaged(ValueError):
    """A place in an archive where no whole record begins."""


class Archive:
    """Whole records of one file, and the gaps between them."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source, self.size = source, source.size()

    def _member(self, at: int) -> tuple[bytes, int]:
        """What the gzip member at ``at`` holds, and where it ends."""
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            data = self.source.read_at(min(CHUNK, self.size - at), at)
            if not data:
                raise Damaged("the compressed data end early")
            try:
                parts.append(unpack.decompress(data))
            except zlib.error as error:
                raise Damaged(str(error)) from error
            if len(parts) == 1 and not b"WARC/1.".startswith(parts[0][:7]):
                raise Damaged("no version line")
            at += len(data) - len(unpack.unused_data)
        return b"".join(parts), at

    def _plain(self, at: int) -> tuple[bytes, int]:
        """The record at ``at`` as far as its headers say, and where it ends."""
        head = b""
        while b"\r\n\r\n" not in head:
            more = self.source.read_at(min(4096, self.size - at - len(head)), at + len(head))
            if not more or len(head) > CHUNK:
                raise Damaged("the headers don't end")
            head += more
        start = head.index(b"\r\n\r\n") + 4
        end = at + start + _length(_fields(head[:start])) + 4
        if end > self.size:
            raise Damaged("the record ends early")
        return self.source.read_at(end - at, at), end

    def _record(self, at: int) -> tuple[dict, int]:
        begins = self.source.read_at(min(7, self.size - at), at)
        if not START.match(begins):
            raise Damaged("no record begins here")
        data, end = self._member(at) if begins.startswith(b"\x1f") else self._plain(at)
        return _parsed(data), end

    def _next(self, at: int) -> int:
        """The next place from ``at`` on where a record may begin, or the end."""
        while at < self.size:
            data = self.source.read_at(min(CHUNK, self.size - at), at)
            found = START.search(data)
            if found:
                return at + found.start()
            at += max(len(data) - 6, 1)
        return self.size

    def __iter__(self) -> Iterator[dict]:
        at, lost, problem = 0, None, None
        while at < self.size:
            try:
                record, end = self._record(at)
            except Damaged as error:
                if lost is None:
                    lost, problem = at, str(error)
                at = self._next(at + 1)
                continue
            if lost is not None:
                yield {"offset": lost, "length": at - lost, "problem": problem}
                lost = None
            yield record | {"offset": at, "length": end - at}
            at = end
        if lost is not None:
            yield {"offset": lost, "length": self.size - lost, "problem": problem}


def _fields(head: bytes) -> dict[str, str]:
    """Named fields of a record's head, names in lower case."""
    version, *lines = head.decode("utf-8", "replace").rstrip("\r\n").split("\r\n")
    if not re.fullmatch(r"WARC/1\.\d", version):
        raise Damaged("no version line")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise Damaged("a header has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _length(fields: dict[str, str]) -> int:
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise Damaged("no length is given")
    return int(length)


def _parsed(data: bytes) -> dict:
    """The record that ``data`` holds, with its digests checked."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = _length(fields)
    block = rest[:size]
    if not blank or rest[size:] != b"\r\n\r\n":
        raise Damaged("the length is wrong")
    kind = fields.get("warc-type")
    payload, full = block, size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
        full = len(payload) if kind != "revisit" else int(told[1]) if told else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        own = _base32(hashlib.sha1(payload).digest())
        if digest not in (None, own) and ":" not in digest:
            raise Damaged("the payload's digest is wrong")
        digest = own
    said = fields.get("warc-block-digest", "")
    if said.startswith("sha1:") and said[5:] != _base32(hashlib.sha1(block).digest()):
        raise Damaged("the block's digest is wrong")
    ids = {name: fields.get(f"warc-{name.replace('_', '-')}") for name in ("record_id", "refers_to")}
    return {"record_type": kind, "uri": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": full, "payload": payload if kind != "revisit" else None,
            **{name: value and unquote(value.strip("<>").removeprefix("urn:record:")) for name, value in ids.items()}}


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every whole record of the archives at ``path``, and every gap between them.

    Files may be plain or hold one gzip member for each record.  A gap has
    ``problem``, the first check that failed there, beside its place; its
    other columns are null, and ``problem`` is null for records.
    ``payload_digest`` is the bare base32 SHA-1 of the whole payload, which a
    revisit names without holding it.  Without ``payloads`` that column is
    null.  Each file is read by one task, one record at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = _opened(path)
            rows, held = [], 0
            with system.open_input_file(name) as source:
                for found in Archive(source):
                    if not payloads:
                        found["payload"] = None
                    rows.append(found | {"path": path})
                    held += len(found.get("payload") or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _READ)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _READ)

    paths = files.where("path is not null").select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(read, RECORDS)
