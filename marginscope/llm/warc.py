"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` reads archives with one gzip member for
each record, and uncompressed ones.  Each file is a partition.  Filters on
header columns are applied as soon as a record's header is read: the content of a
record that they leave out is skipped, neither kept nor parsed.  With
``option("payload", "false")`` only the head of an HTTP answer is read, for the payload's
length, and what follows is skipped too.

``df.write.format("warc").mode("append").save(folder)`` writes one archive for each
partition.  Archives appear under their names only once all tasks are done, so a
failed or repeated task leaves no second copy.

Folders may be in any store that ``pyarrow.fs`` opens.  :func:`register` makes the
format known to a session.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)

from marginscope.llm.text_columns import let

# Column of the data source and the record header that it holds.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARROW_SCHEMA = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())])
_EMPTY_LINE = b"\r\n\r\n"
_HEAD = 4096  # bytes of a record in which the end of its HTTP head is first looked for
_CHUNK = 1 << 20
_BATCH_BYTES = 16 << 20
_BATCH_ROWS = 10_000

_TESTS: dict[type, Callable[[str, object], bool]] = {
    EqualTo: lambda have, want: have == want,
    In: lambda have, want: have in want,
    StringStartsWith: lambda have, want: have.startswith(want),
    StringEndsWith: lambda have, want: have.endswith(want),
    StringContains: lambda have, want: want in have,
    IsNotNull: lambda have, want: True,
}


class _Stream:
    """Bytes of an archive, decompressed if it is gzipped."""

    def __init__(self, raw: BinaryIO):
        self.raw = raw
        self.held = raw.read(_CHUNK)
        self.at = 0
        self.inflate = zlib.decompressobj(31) if self.held[:2] == b"\x1f\x8b" else None
        if self.inflate:
            self.packed, self.held = self.held, b""

    def _more(self) -> bytes:
        if not self.inflate:
            return self.raw.read(_CHUNK)
        while True:
            if self.inflate.eof:  # the next record has a member of its own
                self.packed, self.inflate = self.inflate.unused_data, zlib.decompressobj(31)
            if not self.packed:
                self.packed = self.raw.read(_CHUNK)
                if not self.packed:
                    return b""
            out = self.inflate.decompress(self.packed, _CHUNK)
            self.packed = self.inflate.unconsumed_tail
            if out:
                return out

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to ``mark``, which is passed over; None at the archive's end."""
        while True:
            end = self.held.find(mark, self.at)
            if end >= 0:
                part, self.at = self.held[self.at : end], end + len(mark)
                return part
            more = self._more()
            if not more:
                return None
            self.held, self.at = self.held[self.at :] + more, 0

    def take(self, size: int) -> bytes:
        parts = []
        for part in self._parts(size):
            parts.append(part)
        return b"".join(parts)

    def take_until(self, mark: bytes, size: int) -> bytes:
        """Bytes up to the end of ``mark``, or ``size`` bytes if it is not among them."""
        found = b""
        while len(found) < size:
            seen = max(0, len(found) - len(mark) + 1)
            part = next(self._parts(min(size - len(found), _HEAD)))
            found += part
            end = found.find(mark, seen)
            if end >= 0:
                self.at -= len(found) - end - len(mark)  # all of it is from the last part
                return found[: end + len(mark)]
        return found

    def skip(self, size: int) -> None:
        beyond = size - (len(self.held) - self.at)
        if not self.inflate and beyond > 0:
            self.raw.seek(beyond, 1)
            self.held, self.at = b"", 0
            return
        for _ in self._parts(size):
            pass

    def _parts(self, size: int) -> Iterator[bytes]:
        while size:
            if self.at == len(self.held):
                self.held, self.at = self._more(), 0
                if not self.held:
                    raise EOFError("the archive ends within a record")
            part = self.held[self.at : self.at + size]
            self.at += len(part)
            size -= len(part)
            yield part


def _fields(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space goes on
    with the one before."""
    fields: dict[str, str] = {}
    name = ""
    for line in block.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_records(raw: BinaryIO, wanted: Callable[[dict[str, str | None]], bool], payload: bool = True) -> Iterator[dict]:
    """Records of one archive whose header columns are ``wanted``."""
    stream = _Stream(raw)
    while True:
        head = stream.until(_EMPTY_LINE)
        if head is None:
            return
        if not head.strip():  # the empty lines that end a record
            continue
        fields = _fields(head.lstrip(b"\r\n"))
        size = int(fields.get("content-length", 0))
        record: dict = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        if not wanted(record):
            stream.skip(size)
        else:
            http = {}
            if fields.get("content-type", "").startswith("application/http"):
                top = stream.take_until(_EMPTY_LINE, size)
                http = _fields(top)
                size -= len(top)
            record["payload_length"] = int(http.get("content-length", size))
            if payload and record["record_type"] != "revisit":
                record["payload"] = stream.take(size)
            else:
                stream.skip(size)
                record["payload"] = None
            yield record


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class WarcReader(DataSourceReader):
    folder: str
    payload: bool
    tests: list[tuple[type, str, object]] = field(default_factory=list)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if type(f) in _TESTS and f.attribute[0] in HEADERS:
                self.tests.append((type(f), f.attribute[0], getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[_File]:
        store, path = fs.FileSystem.from_uri(self.folder)
        hidden = lambda f: f.base_name[:1] in "._"
        found = store.get_file_info(fs.FileSelector(path))
        return [_File(f.path) for f in found if f.is_file and not hidden(f)] or [_File("")]

    def _wanted(self, record: dict[str, str | None]) -> bool:
        return all(record[c] is not None and _TESTS[kind](record[c], value) for kind, c, value in self.tests)

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        rows, held = [], 0
        with store.open_input_file(partition.path) as raw:
            for record in read_records(raw, self._wanted, self.payload):
                rows.append(record)
                held += len(record["payload"] or b"")
                if held > _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def record_bytes(row: dict) -> bytes:
    """One record.  Its content is an HTTP answer; a revisit has only the head of it,
    which keeps the payload's length."""
    payload = row["payload"] or b""
    length = len(payload) if row.get("payload_length") is None else row["payload_length"]
    content = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    if row["record_type"] != "revisit":
        content += payload
    one_line = lambda value: " ".join(str(value).split())
    head = [f"{h}: {one_line(row[c])}" for c, h in HEADERS.items() if row.get(c) is not None]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(content)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + content + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    name: str


@dataclass
class WarcWriter(DataSourceArrowWriter):
    folder: str

    def _places(self, name: str) -> tuple[fs.FileSystem, str, str]:
        store, path = fs.FileSystem.from_uri(self.folder)
        return store, f"{path}/_unfinished/{name}", f"{path}/{name}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        name = f"{uuid.uuid4().hex}.warc.gz"
        store, unfinished, _ = self._places(name)
        store.create_dir(unfinished.rpartition("/")[0], recursive=True)
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    member = zlib.compressobj(wbits=31)
                    row = batch.slice(k, 1).to_pylist()[0]
                    out.write(member.compress(record_bytes(row)) + member.flush())
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        for m in filter(None, messages):
            store, unfinished, finished = self._places(m.name)
            store.move(unfinished, finished)

    def abort(self, messages: list[_Written | None]) -> None:
        for m in filter(None, messages):
            store, unfinished, _ = self._places(m.name)
            store.delete_file(unfinished)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: write to a new folder with mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session, with filters applied while reading."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def sha1_base32(value: Column) -> Column:
    """SHA-1 in base 32, as WARC headers have it.  Five hex digits are four of base 32."""
    quarter = lambda digest, i: F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0")
    digits = let(F.sha1(value), lambda digest: F.concat(*[quarter(digest, i) for i in range(8)]))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records_of(pages: DataFrame, date: datetime | None = None, least_bytes: int = 0) -> DataFrame:
    """A WARC record for each page, with the columns of the data source.

    Of pages with equal HTML of at least ``least_bytes`` bytes, that with the largest
    ``page_id`` becomes a response and the others revisits of it; smaller ones are all
    responses.  A null HTML is empty.  Rows that repeat the largest ``page_id`` are all
    responses, and so are pages without an id; different pages under one id are judged each
    by its own HTML.  Record ids are ``urn:page:`` and the ``page_id``.  An empty table gives
    no records; very long pages are written whole.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.select(
        "page_id", "url", html.alias("html"), sha1_base32(html).alias("digest"), F.octet_length(html).cast("long").alias("size")
    )
    shared = marked.select("page_id", "digest", "size").filter(F.col("size") >= least_bytes)
    latest = shared.groupBy("digest", "size").agg(F.max("page_id").alias("latest"), F.min("page_id").alias("first"))
    latest = latest.filter("first <> latest").drop("first")
    # narrow rows find what they revisit; only then do the wide ones move, by page
    revisits = shared.join(latest, ["digest", "size"]).filter("page_id <> latest").distinct()
    as_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    again = F.col("latest").isNotNull()
    return marked.join(revisits, ["page_id", "digest", "size"], "left").select(
        as_id(F.col("page_id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(when).alias("date"),
        F.concat(F.lit("sha1:"), F.col("digest")).alias("payload_digest"),
        as_id(F.col("latest")).alias("refers_to"),
        F.when(again, SAME_PAYLOAD).alias("profile"),
        F.col("size").alias("payload_length"),
        F.when(~again, F.col("html")).alias("payload"),
    )


def archive(pages: DataFrame, folder: str, date: datetime | None = None, least_bytes: int = 0) -> None:
    """Write :func:`records_of` ``pages`` as archives to ``folder``, which should be new."""
    register(pages.sparkSession)
    records_of(pages, date, least_bytes).write.format("warc").mode("append").save(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives in ``folder`` hold for each page: ``page_id``,
    ``payload_bytes``, ``payload_digest`` (bare SHA-1 in base 32), ``record_type`` and
    ``refers_to`` (the page that a revisit refers to).

    The digest of a response is that of the payload as read; a revisit has no payload
    and keeps its header's.  An empty folder gives no rows.
    """
    register(spark)
    records = spark.read.format("warc").load(folder).filter(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
