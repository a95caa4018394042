"""Web archives as a Spark data source, and pages written as deduplicated records.

``spark.read.format("warc")`` plans one task for a run of archive files.  A task
reads each record's headers first.  Conditions on record type and headers are pushed
down to it, and a record that fails them is skipped without decompressing the rest,
by the length that its gzip member states, or by reading on where it states none.

Writing makes one archive per task, each record a gzip member of its own.  Archives
appear in the folder only when all tasks have succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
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
    StringStartsWith,
    WriterCommitMessage,
)

from hydroframe.llm.common import free_name, numbered, small_side
from hydroframe.session import scratch_path

RECORD = """record_type string, record_id string, target_uri string, payload_digest string,
            refers_to string, payload_bytes long, payload binary"""
#: Columns that a record's headers give, with their names there.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
#: A revisit whose payload has the digest of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_END = b"\r\n\r\n"
STEP = 1 << 16


def _place(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that ``uri`` names, and the path there."""
    return pafs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def gzip_member(data: bytes) -> bytes:
    """A gzip member whose header has its own length, so that readers can skip it."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    extra = b"sl" + struct.pack("<HII", 8, 24 + len(body), len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body


def _stated_length(start: bytes) -> int | None:
    """The length that a gzip member states in its header, if it does."""
    if len(start) < 24 or not start[3] & 4 or start[12:16] != b"sl\x08\x00":
        return None
    return struct.unpack_from("<I", start, 16)[0]


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class _Member:
    """One gzip member of an open archive, decompressed as far as asked for."""

    def __init__(self, file: io.BufferedReader, offset: int):
        self._file, self._offset = file, offset
        self._unpack = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._read = 0
        self.data = bytearray()
        self.length: int | None = None
        self._more()

    def _more(self) -> None:
        self._file.seek(self._offset + self._read)
        raw = self._file.read(STEP)
        if not self._read:
            self.length = _stated_length(raw)
        self._read += len(raw)
        self.data += self._unpack.decompress(raw)
        if self._unpack.eof:
            self.length = self._read - len(self._unpack.unused_data)
        elif not raw:
            raise EOFError(f"the archive ends within the record at byte {self._offset}")

    def up_to(self, mark: bytes, start: int = 0) -> int:
        """Decompress until ``mark`` appears; where it ends, or the end of the member."""
        while (found := self.data.find(mark, start)) < 0 and not self._unpack.eof:
            self._more()
        return found + len(mark) if found >= 0 else len(self.data)

    def whole(self) -> bytearray:
        while not self._unpack.eof:
            self._more()
        return self.data

    def end(self) -> int:
        if self.length is None:
            self.whole()
        return self._offset + self.length


def read_records(file: io.BufferedReader, size: int, wanted: list[Filter], payloads: bool) -> Iterator[dict]:
    """The records of one archive that meet all of ``wanted``, as rows."""
    offset = 0
    while offset < size:
        record = _Member(file, offset)
        block = record.up_to(HEAD_END)
        headers = _headers(bytes(record.data[:block]))
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        if all(_meets(row, condition) for condition in wanted):
            http = row["record_type"] in ("response", "revisit") and "http" in headers.get("content-type", "")
            start = record.up_to(HEAD_END, block) if http else block
            stated = _headers(bytes(record.data[block:start])).get("content-length") if http else headers.get("content-length")
            row["payload_bytes"] = int(stated) if stated else None
            has_payload = payloads and row["record_type"] != "revisit"
            stop = block + int(headers.get("content-length", 0))
            row["payload"] = bytes(record.whole()[start:stop]) if has_payload else None
            yield row
        offset = record.end()


def _meets(row: dict, condition: Filter) -> bool:
    value = row[condition.attribute[0]]
    if isinstance(condition, IsNotNull):
        return value is not None
    if isinstance(condition, In):
        return value in condition.value
    if isinstance(condition, StringStartsWith):
        return value is not None and value.startswith(condition.value)
    return value is not None and value == condition.value


@dataclass
class Archives(InputPartition):
    """Archive files that one task reads, with their sizes."""

    files: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    """Options: ``path``; ``payload`` (false leaves payloads undecoded); ``taskBytes``."""

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._payloads = options.get("payload", "true").lower() == "true"
        self._task_bytes = int(options.get("taskBytes", 64 << 20))
        self._wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, EqualTo | In | IsNotNull | StringStartsWith) and condition.attribute[0] in HEADERS:
                self._wanted.append(condition)
            else:
                yield condition

    def partitions(self) -> list[Archives]:
        files, folder = _place(self._path)
        found = files.get_file_info(pafs.FileSelector(folder, recursive=False))
        runs, room = [Archives([])], self._task_bytes
        for info in sorted((f for f in found if f.path.endswith(".warc.gz")), key=lambda f: f.path):
            if runs[-1].files and info.size > room:
                runs.append(Archives([]))
                room = self._task_bytes
            runs[-1].files.append((info.path, info.size))
            room -= info.size
        return runs

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        files, _ = _place(self._path)
        names = [*HEADERS, "payload_bytes", "payload"]
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in names])
        for path, size in partition.files:
            with io.BufferedReader(files.open_input_file(path), 1 << 20) as file:
                rows, held = [], 0
                for row in read_records(file, size, self._wanted, self._payloads):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``record_id``, ``target_uri``, ``refers_to`` and ``payload``.

    A row with ``refers_to`` becomes a revisit of that record, without payload.
    """

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._date = options.get("date", "1970-01-01T00:00:00Z")
        self._pending = f"_pending-{uuid.uuid4().hex}"

    def _record(self, name: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http if refers_to else http + payload
        headers = {
            "WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": name,
            "WARC-Date": self._date,
            "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "WARC-Refers-To": refers_to,
            "WARC-Profile": SAME_PAYLOAD if refers_to else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block)),
        }
        lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
        return "\r\n".join(lines).encode() + HEAD_END + block + HEAD_END

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = _place(self._path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        files.create_dir(f"{folder}/{self._pending}", recursive=True)
        with files.open_output_stream(f"{folder}/{self._pending}/{name}", compression=None) as out:
            for batch in iterator:
                columns = (batch.column(c).to_pylist() for c in ("record_id", "target_uri", "refers_to", "payload"))
                for row in zip(*columns, strict=True):
                    out.write(gzip_member(self._record(*row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = _place(self._path)
        files.create_dir(folder, recursive=True)
        for message in filter(None, messages):
            files.move(f"{folder}/{self._pending}/{message.name}", f"{folder}/{message.name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        files, folder = _place(self._path)
        if files.get_file_info(f"{folder}/{self._pending}").type != pafs.FileType.NotFound:
            files.delete_dir(f"{folder}/{self._pending}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with conditions pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html", least_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` into archives under ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it; smaller payloads are all
    responses.  A null payload is empty, a null id comes after all others, and of
    rows that repeat the smallest id one is the response.  Other columns of
    ``pages`` are not written.  No payload is shuffled unless too many repeat for
    their digests to be sent to every task.
    """
    spark = pages.sparkSession
    register(spark)
    folder = scratch_path(spark, "repeated-payloads")
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    place = free_name(pages, "position")
    rows = numbered(pages, place).select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.col(place).alias("position"))
    order = F.coalesce("id", F.lit(2**63 - 1))
    (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
     .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.min_by("position", order).alias("first"))
     .where("copies > 1").drop("copies").write.parquet(folder))
    revisits = rows.join(small_side(spark.read.parquet(folder)), "digest", "left")
    record = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    first = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("first_id").cast("string"), F.lit("")), F.lit(">"))
    (revisits.select(record.alias("record_id"), "target_uri",
                     F.when(F.col("first") != F.col("position"), first).alias("refers_to"), "payload")
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages table to archives and list the records that they hold."""
    path = scratch_path(spark, "archives")
    write_pages(spark.read.parquet(f"{root}/pages.parquet"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (spark.read.format("warc").option("payload", "false").load(path)
            .where(F.col("record_type").isin("response", "revisit"))
            .select(page("record_id").alias("page_id"), "payload_bytes",
                    F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                    page("refers_to").alias("refers_to")))
