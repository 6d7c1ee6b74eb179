"""WARC archives as a Spark data source, and an archive of crawled pages without repeats.

``spark.read.format("warc").load(path)`` plans one partition per archive file
and parses record headers first.  Filters ``record_type = ...`` (also ``in``)
and on any other header column are checked on the headers; payloads that they
rule out, or that option ``payload=false`` leaves out, are not decompressed.
Files are reached through pyarrow's file systems (local, HDFS, object stores);
a path without a scheme is a local one.  Every file of a folder is read, packed
or plain, but for names that begin with ``_`` or ``.``; one that is no archive
fails the job.

The writer gives each record a gzip member of its own.  The member's header
holds its length (extra field ``sl``), so a reader can skip it; archives
without that field are read as well.  Tasks write files under their final
names, ``written-*``.  A write that succeeds ends with a list of its files,
``_written-*``, and only listed ones are read: what a lost or repeated task
leaves behind does not count, and no file is ever moved.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, WriterCommitMessage)

from epipanel.llm.tables import table
from epipanel.session import fresh_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type",
           "target_uri": "warc-target-uri", "refers_to": "warc-refers-to",
           "payload_digest": "warc-payload-digest"}
ARROW_SCHEMA = pa.schema([(name, pa.string()) for name in HEADERS]
                         + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
READ_BYTES = 1 << 20
MIN_REPEAT_BYTES = 100
UNDATED = "1970-01-01T00:00:00Z"
WRITTEN = "written-"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def gzip_member(content: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    data = packer.compress(content) + packer.flush()
    length = 12 + 12 + len(data) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", 12) + b"sl\x08\0"
            + struct.pack("<II", length, len(content) & 0xFFFFFFFF) + data
            + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF))


def member_length(head: bytes) -> int:
    """The length that a gzip member states of itself, else 0."""
    if len(head) >= 24 and head[3] & 4 and head[12:14] == b"sl":
        return struct.unpack("<I", head[16:20])[0]
    return 0


def header_value(text: str | None) -> str:
    return quote(text or "", safe="!#$%&'()*+,/:;=?@[]~<>")


def record(row: dict) -> bytes:
    """A response record, or a revisit record that has only the HTTP header."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % size)
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}",
             f"WARC-Record-ID: <{header_value(row['record_id'])}>", f"WARC-Date: {UNDATED}",
             f"WARC-Target-URI: {header_value(row['target_uri'])}",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
             "Content-Type: application/http; msgtype=response"]
    if row["record_type"] == "revisit":
        payload = b""
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{header_value(row['refers_to'])}>"]
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return gzip_member("\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n")


class Plain:
    """One record read piece by piece."""

    def __init__(self, source, start: int) -> None:
        self.source, self.next, self.held = source, start, b""

    def _read(self, least: int) -> bytes:
        self.source.seek(self.next)
        data = self.source.read(min(max(least, 4096), READ_BYTES))
        self.next += len(data)
        return data

    def _more(self, least: int) -> bool:
        data = self._read(least)
        self.held += data
        return bool(data)

    def until(self, mark: bytes) -> bytes:
        while mark not in self.held:
            if not self._more(0):
                raise ValueError("a record's header has no end")
        head, _, self.held = self.held.partition(mark)
        return head

    def take(self, size: int) -> bytes:
        pieces, have = [self.held], len(self.held)
        while have < size:
            self.held = b""
            if not self._more(size - have):
                raise ValueError("a record is shorter than its header says")
            pieces.append(self.held)
            have += len(self.held)
        whole = b"".join(pieces)
        self.held = whole[size:]
        return whole[:size]


class Inflated(Plain):
    """One gzip member read piece by piece."""

    def __init__(self, source, start: int) -> None:
        super().__init__(source, start)
        self.unzip = zlib.decompressobj(31)
        self.pending = b""

    def _more(self, least: int) -> bool:
        if self.unzip.eof:
            return False
        if not self.pending:
            self.pending = self._read(least)
            if not self.pending:
                raise EOFError("the archive ends inside a record")
        self.held += self.unzip.decompress(self.pending, max(least, 4096))
        self.pending = self.unzip.unconsumed_tail
        return True

    def end(self) -> int:
        """Decompress what is left and give the place after the member."""
        while self._more(READ_BYTES):
            self.held = b""
        return self.next - len(self.unzip.unused_data)


def parse_headers(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(source, size: int, wanted: dict[str, set], payload: bool) -> Iterator[dict]:
    """Records whose header columns are in ``wanted``."""
    place = 0
    while place < size:
        source.seek(place)
        start = source.read(24)
        packed = start.startswith(b"\x1f\x8b")
        if not packed and not start.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {place}")
        member = Inflated(source, place) if packed else Plain(source, place)
        head = member.until(b"\r\n\r\n")
        headers = parse_headers(head)
        block = int(headers.get("content-length", 0))
        length = member_length(start) if packed else len(head) + 4 + block + 4
        row = {name: headers.get(key) for name, key in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].split(":")[-1]
        if all(row[name] in values for name, values in wanted.items()):
            inner = member.until(b"\r\n\r\n") if "http" in headers.get("content-type", "") else None
            http = {} if inner is None else parse_headers(inner)
            body = block - (0 if inner is None else len(inner) + 4)
            row["payload_bytes"] = int(http.get("content-length", body))
            row["payload"] = member.take(body) if payload and row["record_type"] != "revisit" else None
            yield row
        place = place + length if length else member.end()


@dataclass
class ArchiveFile(InputPartition):
    path: str
    size: int


@dataclass
class Written(WriterCommitMessage):
    files: list


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            values = ({one.value} if isinstance(one, EqualTo)
                      else set(one.value) if isinstance(one, In) else None)
            if values is None or one.attribute[0] not in HEADERS:
                yield one
            else:
                name = one.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[ArchiveFile]:
        system, path = file_system(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.File:
            return [ArchiveFile(found.path, found.size)]
        inside = system.get_file_info(fs.FileSelector(path))
        listed = set()
        for one in inside:
            if one.base_name.startswith("_" + WRITTEN):
                with system.open_input_stream(one.path, compression=None) as names:
                    listed.update(names.read().decode().split("\n"))
        return [ArchiveFile(f.path, f.size) for f in sorted(inside, key=lambda f: f.path)
                if f.type == fs.FileType.File and not f.base_name.startswith(("_", "."))
                and (f.base_name in listed or not f.base_name.startswith(WRITTEN))] or [ArchiveFile("", 0)]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.size:
            return
        rows, held = [], 0
        with file_system(self.path)[0].open_input_file(partition.path) as source:
            for row in read_records(source, partition.size, self.wanted, self.payload):
                rows.append(row)
                held += 200 + len(row["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = file_system(self.path)
        system.create_dir(path)
        files, out, held = [], None, 0
        try:
            for batch in iterator:
                for at in range(batch.num_rows):
                    if out is None or held > FILE_BYTES:
                        if out is not None:
                            out.close()
                        files.append(f"{path}/{WRITTEN}{uuid.uuid4().hex}.warc.gz")
                        out, held = system.open_output_stream(files[-1], compression=None), 0
                    data = record(batch.slice(at, 1).to_pylist()[0])
                    out.write(data)
                    held += len(data)
        finally:
            if out is not None:
                out.close()
        return Written(files)

    def commit(self, messages: list[Written]) -> None:
        system, path = file_system(self.path)
        names = [name.rpartition("/")[2] for message in messages if message for name in message.files]
        with system.open_output_stream(f"{path}/_{WRITTEN}{uuid.uuid4().hex}", compression=None) as out:
            out.write("\n".join(sorted(names)).encode())

    def abort(self, messages: list[Written]) -> None:
        system = file_system(self.path)[0]
        for name in [name for message in messages if message for name in message.files]:
            system.delete_file(name)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``pages`` (page_id, url, html), each payload stored once.

    Of equal payloads of at least 100 bytes the one with the smallest page_id
    is the response, the others revisit it.  Null html is an empty payload.
    """
    name = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload"),
                       F.sha2(payload, 256).alias("payload_digest"))
    repeated = (own.where(F.octet_length("payload") >= MIN_REPEAT_BYTES)
                .groupBy("payload_digest").agg(F.min("page_id").alias("first"),
                                               F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    return own.join(repeated, "payload_digest", "left").select(
        name(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Archive all crawled pages and list what the archives hold.

    Sizes and digests of responses are taken from the payloads read back,
    those of revisits from their headers.
    """
    register(spark)
    output = output or fresh_dir(spark, "page-archive")
    page_records(table(spark, data_dir, "pages")).write.format("warc").mode("append").save(output)
    archive = spark.read.format("warc")
    number = lambda column: F.substring_index(column, ":", -1).cast("long")
    listed = lambda size, digest, rows: rows.select(
        number("record_id").alias("page_id"), size.alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
    responses = listed(F.octet_length("payload").cast("long"), F.sha2("payload", 256),
                       archive.load(output).where("record_type = 'response'"))
    revisits = listed(F.col("payload_bytes"), F.col("payload_digest"),
                      archive.option("payload", "false").load(output)
                      .where("record_type = 'revisit'"))
    return responses.unionByName(revisits)
