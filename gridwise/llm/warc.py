"""A Spark data source for WARC archives, and a writer that stores copies once.

``spark.read.format("warc")`` plans one partition per group of files.  Filters
on ``type``, ``record_id`` and ``target_uri`` are applied to a record's headers
before its payload is touched, and a schema without ``payload`` skips every
payload.  Each record is a gzip member of its own, as is usual for WARC, whose
extra field ``SL`` tells its length, so that a skipped record is not inflated;
members without that field are read through.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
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
    StringStartsWith,
    WriterCommitMessage,
)

SCHEMA = "type string, record_id string, target_uri string, headers map<string,string>, payload binary"
HEADER_OF = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI"}
HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The profile that WARC 1.1 names for a revisit whose payload has the digest of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PEEK = 4096
FILES_BYTES = 64 << 20


def record_bytes(headers: dict[str, str], payload: bytes | None) -> bytes:
    """One WARC record as a gzip member; a null payload leaves the block empty."""
    block = b"" if payload is None else HTTP_OK % len(payload) + payload
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "\r\n"]).encode()
    plain = head + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(plain) + packer.flush()
    size = 24 + len(body) + 8
    return (
        struct.pack("<4sIBBHHHQ", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, 0x4C53, 8, size)
        + body
        + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)
    )


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def read_records(stream, wanted, payloads: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and payload of every record whose headers ``wanted`` accepts."""
    at = 0
    while True:
        stream.seek(at)
        first = stream.read(PEEK)
        if not first:
            return
        size = struct.unpack_from("<Q", first, 16)[0] if first[3] == 4 and first[12:14] == b"SL" else None
        unpack = zlib.decompressobj(31)
        plain, fed = unpack.decompress(first), len(first)
        while b"\r\n\r\n" not in plain and not unpack.eof:
            more = stream.read(PEEK)
            if not more:
                raise ValueError("the archive ends inside a record")
            plain, fed = plain + unpack.decompress(more), fed + len(more)
        head, _, block = plain.partition(b"\r\n\r\n")
        headers = _headers(head)
        take = wanted(headers)
        if size is None or (take and payloads):
            rest = [block]
            while not unpack.eof:
                more = stream.read(1 << 20 if size is None else max(1, size - fed))
                if not more:
                    raise ValueError("the archive ends inside a record")
                fed += len(more)
                rest.append(unpack.decompress(more))
            size = fed - len(unpack.unused_data)
            block = b"".join(rest)[: int(headers["Content-Length"])]
        at += size
        if take:
            http = headers.get("Content-Type", "").startswith("application/http")
            yield headers, (block.partition(b"\r\n\r\n")[2] if http else block) if payloads else None


def arrow_uri(path: str) -> str:
    """The path as Arrow's file systems name it: Spark's ``s3a`` and ``s3n`` are plain ``s3`` there."""
    return re.sub(r"^s3[an]://", "s3://", path)


class FileGroup(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if name in HEADER_OF and isinstance(f, EqualTo):
                self.tests.append((HEADER_OF[name], "in", (f.value,)))
            elif name in HEADER_OF and isinstance(f, In):
                self.tests.append((HEADER_OF[name], "in", tuple(f.value)))
            elif name in HEADER_OF and isinstance(f, StringStartsWith):
                self.tests.append((HEADER_OF[name], "starts", (f.value,)))
            else:
                yield f

    def partitions(self):
        store, root = fs.FileSystem.from_uri(arrow_uri(self.path))
        found = store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        found = sorted((f.path, f.size) for f in found if f.base_name.endswith(".warc.gz") and f.base_name[0] not in "._")
        groups, held = [[]], 0
        for path, size in found:
            if groups[-1] and held + size > FILES_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(path)
            held += size
        return [FileGroup(g) for g in groups]

    def wanted(self, headers: dict[str, str]) -> bool:
        return all(
            (v := headers.get(name)) is not None and (v in values if how == "in" else v.startswith(values[0]))
            for name, how, values in self.tests
        )

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(arrow_uri(self.path))
        for path in partition.files:
            with store.open_input_file(path) as stream:
                for headers, payload in read_records(stream, self.wanted, "payload" in self.columns):
                    whole = {k: headers.get(h) for k, h in HEADER_OF.items()} | {"headers": headers, "payload": payload}
                    yield tuple(whole[c] for c in self.columns)


class WrittenFile(WriterCommitMessage):
    def __init__(self, path: str):
        self.path = path


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a hidden file; the commit gives the winners their names."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = fs.FileSystem.from_uri(arrow_uri(self.path))
        store.create_dir(root, recursive=True)
        path = f"{root}/.{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                for headers, payload in zip(batch["headers"], batch["payload"], strict=True):
                    out.write(record_bytes(dict(headers.as_py()), payload.as_py()))
        return WrittenFile(path)

    def commit(self, messages):
        store, _ = fs.FileSystem.from_uri(arrow_uri(self.path))
        for i, m in enumerate(m for m in messages if m is not None):
            folder, _, name = m.path.rpartition("/")
            store.move(m.path, f"{folder}/part-{i:06d}-{name[1:]}")

    def abort(self, messages):
        store, _ = fs.FileSystem.from_uri(arrow_uri(self.path))
        for m in messages:
            if m is not None:
                store.delete_file(m.path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("WARC archives are only added to; use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100
) -> None:
    """Archive web pages as WARC records in the folder ``path``.

    Of pages whose payloads are equal and at least ``least_bytes`` long, the one
    with the smallest key becomes a response and the others revisit it, so the
    payload is stored once.  Shorter pages are all responses.  A null page has
    an empty payload; repeated rows of the smallest key are all responses.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    given = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"),
    )
    shared = (
        given.where(F.col("size") >= least_bytes)
        .groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    found = given.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("key"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:x-page:"), F.col(c).cast("string"), F.lit(">"))
    headers = F.create_map(
        F.lit("WARC-Type"), F.when(revisit, "revisit").otherwise("response"),
        F.lit("WARC-Record-ID"), F.coalesce(name("key"), F.lit("<urn:x-page:>")),
        F.lit("WARC-Target-URI"), F.col("url"),
        F.lit("WARC-Date"), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha256:"), F.col("digest")),
        F.lit("WARC-Refers-To"), F.when(revisit, name("first")),
        F.lit("WARC-Profile"), F.when(revisit, F.lit(SAME_PAYLOAD)),
        F.lit("X-Payload-Length"), F.col("size").cast("string"),
        F.lit("Content-Type"), F.when(~revisit, "application/http; msgtype=response"),
    )
    records = found.select(headers.alias("headers"), F.when(~revisit, F.col("payload")).alias("payload"))
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)
