"""Web archive (WARC) files written and read as streams of chunk rows.

A record travels as rows of (record, chunk number, bytes), so neither the
writer nor the reader holds more than some chunks, however large a page is.
The reader carries a running digest from chunk to chunk; the last one is the
digest of the whole payload and is held against the one that the file states.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratioflow.llm.tables import new_folder, saved

CHUNK_BYTES = 1 << 18
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("chunk_no", pa.int64()), ("is_last", pa.bool_()),
                     ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("data", pa.binary())])


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                    least_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows for :func:`write_archives`, one record per page.

    The payload is the text in UTF-8 (null: empty).  Of pages with equal
    payloads of at least ``least_revisit`` bytes, the one with the smallest id
    is the response and the others are revisits that refer to it, without a
    payload of their own.  Rows that repeat that id with the same payload are
    responses too, and a null id becomes an empty record name.  Chunks of a
    record follow each other in order.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.select("*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("size"))
    copies = saved(pages.where(F.col("size") >= least_revisit).groupBy("sha1", "size")
                   .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "page-copies")
    revisit = F.col("id") != F.col("first_id")
    size = F.when(revisit, 0).otherwise(F.col("size"))
    at = F.col("chunk_no") * chunk_bytes
    return (pages.join(copies, ["sha1", "size"], "left")
            .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "url", "sha1", "payload",
                    F.when(revisit, F.col("first_id").cast("string")).alias("refers_to"), size.alias("size"))
            .select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("size") - 1) / chunk_bytes))
                                              .cast("int"))).alias("chunk_no"))
            .select("record_id", "url", "sha1", "refers_to", "size", "chunk_no",
                    F.substring("payload", (at + 1).cast("int"), F.least(F.lit(chunk_bytes), F.col("size") - at)
                                .cast("int")).alias("data")))


def write_archives(records: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write chunk rows as gzipped WARC files in ``folder``, one file per task,
    and return the files written (path, records).

    Only files in the returned table count: a task that is repeated after an
    executor is lost writes a new file, and its first one stays unlisted."""
    def write(batches):
        files, root = _filesystem(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        count, record = 0, None
        stream = None
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                for row in batch.slice(i, 64).to_pylist():
                    if stream is None:
                        files.create_dir(root, recursive=True)
                        stream = files.open_output_stream(path, compression=None)
                    if row["chunk_no"] == 0:
                        _close(record)
                        record = gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=4, mtime=0)
                        record.write(_header(row, date))
                        count += 1
                    record.write(row["data"])
        if stream is not None:
            _close(record)
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return saved(records.mapInArrow(write, "path string, records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of the listed archives as chunk rows: record_id,
    record_type, refers_to, payload_digest (as stated in the file), chunk_no,
    is_last, bytes_so_far and digest_so_far (base-32 SHA-1 of the payload up to
    and with this chunk) and data.  Fails on a payload that doesn't match its
    stated digest.  A revisit has one empty chunk."""
    def read(batches):
        files, _ = _filesystem(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with files.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in _records(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 256
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)

    schema = ("record_id string, record_type string, refers_to string, payload_digest string, chunk_no long, "
              "is_last boolean, bytes_so_far long, digest_so_far string, data binary")
    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """One row per record of :func:`read_archives`: record_id, payload_bytes and
    payload_digest of the full payload, which a revisit has from the record
    that it refers to, record_type and refers_to."""
    ends = saved(chunks.where("is_last").drop("data", "chunk_no", "is_last"), "archived")
    sizes = (ends.where("record_type = 'response'")
             .groupBy(F.col("record_id").alias("refers_to"), "payload_digest").agg(F.max("bytes_so_far").alias("full")))
    return (ends.join(saved(sizes, "response-sizes"), ["refers_to", "payload_digest"], "left")
            .select("record_id", F.coalesce("full", "bytes_so_far").alias("payload_bytes"), "payload_digest",
                    "record_type", "refers_to"))


def archive_round_trip(pages: DataFrame, **columns) -> DataFrame:
    """Write ``pages`` as archives in a new shared folder, read them back and
    return :func:`archived_payloads`."""
    spark = pages.sparkSession
    folder = new_folder(spark, "warc")
    archives = write_archives(archive_records(pages, **columns), folder)
    return archived_payloads(read_archives(spark, archives, folder))


def _filesystem(folder: str):
    """The file system that holds ``folder``, and its path there."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _close(record) -> None:
    if record is not None:
        record.write(b"\r\n\r\n")
        record.close()


def _header(row: dict, date: str) -> bytes:
    """WARC header and, within the record's block, the HTTP header."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if row['refers_to'] is not None else 'response'}",
             f"WARC-Record-ID: <urn:record:{row['record_id']}>", f"WARC-Date: {date}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + row['size']}"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]))
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:record:{row['refers_to']}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _fields(stream) -> tuple[dict, int]:
    """Header fields up to the empty line, and the bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _records(stream, chunk_bytes: int):
    while version := stream.readline():
        if not version.strip():
            continue  # the lines between records
        fields, _ = _fields(stream)
        _, http_size = _fields(stream)
        left = int(fields["content-length"]) - http_size
        name = {key: fields[key].removeprefix("<urn:record:").removesuffix(">") if key in fields else None
                for key in ("warc-record-id", "warc-refers-to")}
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        digest, done, number = hashlib.sha1(), 0, 0
        while number == 0 or left:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"record {name['warc-record-id']} ends early")
            left -= len(data)
            done += len(data)
            digest.update(data)
            so_far = base64.b32encode(digest.digest()).decode()
            if not left and fields["warc-type"] != "revisit" and so_far != stated:
                raise ValueError(f"record {name['warc-record-id']} doesn't match its digest")
            yield {"record_id": name["warc-record-id"], "record_type": fields["warc-type"],
                   "refers_to": name["warc-refers-to"], "payload_digest": stated, "chunk_no": number,
                   "is_last": not left, "bytes_so_far": done, "digest_so_far": so_far, "data": data}
            number += 1
