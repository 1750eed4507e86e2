"""Web pages written to WARC files in a fixed order, and read back.

Pages are cut into shards of about equal size in the order of their ids.  One task writes a
shard and starts a new file whenever the compressed size reaches a limit.  Pages, shards and
files depend on the pages alone, so a second run writes the same bytes.  A page whose
payload another page also has is a revisit record without the payload.

A task writes under a temporary name of its own and reports its files as rows of a manifest,
of which Spark keeps those of one attempt per task.  Only files in the manifest get their final
names, and readers go by the manifest, so neither a lost executor nor a repeated task adds
or loses a record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodian.llm.tables import corpus_table, stored
from custodian.session import run_folder

#: Payloads from this size on are written once.
REVISIT_BYTES = 1000
#: Uncompressed payload of a shard, which one task writes.
SHARD_BYTES = 128 << 20
#: A file ends with the record that brings it to this compressed size.
FILE_BYTES = 64 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = 0x637573746F64  # marks the record ids that this module gives
_MANIFEST = "shard long, name string, temporary string, records long, bytes long, sha256 string"


def record_id(page_id: int) -> str:
    """A UUID of version 8 that holds the page's 64-bit id."""
    bits = page_id & (1 << 64) - 1
    return f"<{uuid.UUID(int=_NAMESPACE << 80 | 8 << 76 | (bits >> 52) << 64 | 2 << 62 | bits & (1 << 52) - 1).urn}>"


def page_of(record: str) -> int:
    """The page's id from `record_id`."""
    bits = uuid.UUID(record.strip("<>")).int
    value = (bits >> 64 & 0xFFF) << 52 | bits & (1 << 52) - 1
    return value - (1 << 64) if value >> 63 else value


def _line(text: str) -> str:
    """A header value can't hold line breaks."""
    return text.replace("\r", "%0D").replace("\n", "%0A")


def encode_record(page_id: int, url: str | None, payload: bytes | None, size: int, sha1: str,
                  refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; without `payload` it revisits the record of page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {_line(url or 'urn:none')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
            f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {record_id(refers_to)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Files:
    """The files of one shard, under temporary names."""

    def __init__(self, temporary: str, shard: int, limit: int):
        self.system, self.folder = fs.FileSystem.from_uri(temporary)
        self.shard, self.limit, self.count, self.out = shard, limit, 0, None

    def add(self, record: bytes) -> Iterator[dict]:
        if self.out is None:
            self.path = f"{self.folder}/{self.shard:06d}-{self.count:04d}-{uuid.uuid4().hex}"
            self.out, self.digest, self.records, self.bytes = self.system.open_output_stream(self.path), hashlib.sha256(), 0, 0
        self.out.write(record)
        self.digest.update(record)
        self.records += 1
        self.bytes += len(record)
        if self.bytes >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[dict]:
        if self.out is not None:
            self.out.close()
            self.out = None
            yield {"shard": self.shard, "name": f"pages-{self.shard:06d}-{self.count:04d}.warc.gz", "temporary": self.path,
                   "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}
            self.count += 1


def _writer(temporary: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done = None, []
        for batch in batches:
            columns = [batch[c] for c in ("shard", "page_id", "url", "payload", "size", "sha1", "refers_to")]
            for row in range(batch.num_rows):
                shard, *record = (c[row].as_py() for c in columns)
                if files is None or files.shard != shard:
                    done += files.close() if files else []
                    files = _Files(temporary, shard, file_bytes)
                done += files.add(encode_record(*record, date))
        done += files.close() if files else []
        if done:
            yield pa.RecordBatch.from_pylist(done)
    return write


def _commit(folder: str):
    """Gives the files of the manifest their final names; a repeated task finds them done."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist(), strict=True):
                if system.get_file_info(temporary).type != fs.FileType.NotFound:
                    system.move(temporary, f"{base}/{name}")
            yield batch
    return move


def _shard_starts(pages: DataFrame, shard_bytes: int) -> list[int]:
    """The first page id of every shard but the first: the running total of sizes, cut in equal parts."""
    sizes = stored(pages.groupBy("page_id").agg(F.sum("size").alias("size"))
                   .repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "warc_sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    so_far = F.sum("size").over(Window.partitionBy("part").orderBy("page_id")) + F.col("offset") - F.col("size")
    placed = sizes.join(parts, "part").select("page_id", F.floor(so_far / shard_bytes).alias("shard"))
    starts = placed.groupBy("shard").agg(F.min("page_id").alias("first"))
    return sorted(r.first for r in starts.collect())[1:]


def write_archive(pages: DataFrame, folder: str, date: str, shard_bytes: int = SHARD_BYTES,
                  file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write page_id, url and html as WARC files in the new folder `folder`; returns the manifest.

    `date` is the capture time that all records carry, such as 2025-01-31T00:00:00Z.  Of equal
    payloads of at least `revisit_bytes`, the page with the largest id has the response
    and the others revisit it.  NULL html is an empty payload and a NULL url `urn:none`; rows
    with a NULL page_id raise an error.  Repeated rows are all written; if several rows
    have a payload's largest id, each is a response.  `folder` must be a URI or path that
    all executors reach.  Other columns are ignored.

    The driver holds one number per shard: 6 MB for 100 TB.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = F.when(F.col("page_id").isNull(), F.raise_error(F.lit("page_id is NULL"))).otherwise(F.col("page_id"))
    rows = pages.select(known.cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    marks = stored(rows.select("page_id", "size", "sha1"), "warc_marks")
    shared = stored(marks.filter(F.col("size") >= revisit_bytes).groupBy("sha1", "size")
                    .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
                    .filter("least < refers_to").drop("least"), "warc_shared")
    starts = np.array(_shard_starts(marks, shard_bytes), np.int64)

    @F.pandas_udf("long")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id, "right"))

    revisit = F.when(F.col("page_id") < F.col("refers_to"), F.col("refers_to"))
    records = rows.join(shared, ["sha1", "size"], "left").withColumn("refers_to", revisit).select(
        shard_of("page_id").alias("shard"), "page_id", "url",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "sha1", "refers_to")
    dealt = records.repartitionById(len(starts) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "url", "sha1")
    system, base = fs.FileSystem.from_uri(folder)
    own = f"{base}/_temporary-{uuid.uuid4().hex}"
    system.create_dir(own)
    temporary = f"{folder.rstrip('/')}/{own.rsplit('/', 1)[1]}"
    manifest = stored(dealt.mapInArrow(_writer(temporary, file_bytes, date), _MANIFEST), "warc_written")
    manifest.mapInArrow(_commit(folder), manifest.schema).drop("temporary").write.parquet(f"{folder.rstrip('/')}/manifest")
    system.delete_dir(own)  # holds only what failed attempts left
    return spark.read.parquet(f"{folder.rstrip('/')}/manifest")


def _records(stream: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    data = stream.read(1 << 20)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if parts:
        raise ValueError("the last record is cut off")


def decode_record(record: bytes) -> dict:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest and html of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rsplit(b": ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": None if response else page_of(fields["WARC-Refers-To"]), "payload_bytes": size,
            "payload_digest": digest, "html": payload.decode() if response else None}


_BATCH_BYTES = 8 << 20


def read_archive(spark: SparkSession, folder: str, columns: tuple[str, ...] = (
        "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html")) -> DataFrame:
    """The records of all files in the folder's manifest; a damaged or missing one raises an error.

    `html` is NULL for revisits; payload_bytes and payload_digest (SHA-1 in hex) are those of
    the page's full payload in both cases.
    """
    types = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, expected in zip(batch["name"].to_pylist(), batch["records"].to_pylist(), strict=True):
                rows, held, count = [], 0, 0
                with system.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for record in _records(stream):
                        row = decode_record(record)
                        rows.append({c: row[c] for c in columns})
                        count, held = count + 1, held + len(record)
                        if held > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if count != expected:
                    raise ValueError(f"{name} holds {count} records in place of {expected}")
                yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("shard", "name", "records")
    shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    spark_types = ", ".join(f"{c} {'long' if c in types else 'string'}" for c in columns)
    return manifest.repartitionById(shards, F.col("shard").cast("int")).mapInArrow(read, spark_types)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes `pages` to a new archive in the shared folder and lists its records."""
    folder = run_folder(spark, "page_archive")
    write_archive(corpus_table(spark, root, "pages"), folder, "2025-01-01T00:00:00Z")
    return read_archive(spark, folder, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
