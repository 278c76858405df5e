"""Web archives (WARC 1.1, one gzip member per record) written and read by index.

Writing returns an index: file, offset, length, URL and digest of every
record. Reading starts from index rows, so that only the records asked for are
fetched: their byte ranges are sorted, near ones joined, and each joined range
is read once. Archives are read and written through Arrow's file systems
(local or mounted folders, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.common import read_table, work_table
from civicstat.session import new_work_dir

# An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 1_000_000_000
# Ranges with a smaller gap between them are read together, up to the larger size.
GAP_BYTES = 64_000
RANGE_BYTES = 8_000_000
# Shorter payloads are always stored in full.
SHORTEST_SHARED = 1000

END = "\r\n"
RECORD_ID = "urn:record:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset bigint, length bigint, url string, digest string"
RECORD = ("id bigint, url string, type string, refers_to bigint, payload_length bigint, "
          "digest string, payload binary")


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    address = path.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(address)


def record(number: int | None, url: str | None, payload: bytes, refers_to: int | None,
           when: str) -> tuple[bytes, str]:
    """One WARC record as a gzip member, and its payload's digest in hexadecimal.

    With ``refers_to`` the payload is left out; the record holds only the
    response's header, which tells its length.
    """
    digest = hashlib.sha1(payload)
    name = f"{RECORD_ID}{number}" if number is not None else uuid.uuid4().urn
    http = END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                     f"Content-Length: {len(payload)}", END]).encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Date: {when}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Profile: {IDENTICAL}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    text = END.join([*head, END]).encode() + block + (END * 2).encode()
    return gzip.compress(text, 6, mtime=0), digest.hexdigest()


def parsed(member: bytes) -> tuple:
    """The fields of ``RECORD`` of one record."""
    head, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: (int(name[len(RECORD_ID) + 1:-1])
                           if name and name.startswith(f"<{RECORD_ID}") else None)
    length = int(http.decode().rsplit("Content-Length: ", 1)[1])
    full = fields["WARC-Type"] == "response"
    return (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number(fields.get("WARC-Refers-To")), length,
            base64.b32decode(fields["WARC-Payload-Digest"].split(":")[1]).hex(), payload if full else None)


def with_first_copies(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Add ``refers_to``: for a repeated payload the largest id that has it, null for that row itself.

    Only digests and ids are grouped, and only those that repeat are joined.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "utf-8")
    long = F.when(F.length(payload) >= SHORTEST_SHARED, F.sha1(payload))
    known = pages.select(F.col(id_col).alias("id"), long.alias("_payload")).where("_payload is not null")
    repeated = work_table(known.groupBy("_payload").agg(
        F.max("id").alias("_newest"), F.count(F.lit(1)).alias("n")).where(
        "n > 1 and _newest is not null").drop("n"), "repeated-payloads")
    newest = F.col("_newest")
    return pages.withColumn("_payload", long).join(repeated, "_payload", "left").withColumn(
        "refers_to", F.when(~newest.eqNullSafe(F.col(id_col)), newest)).drop("_payload", "_newest")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write one record for each row of ``pages`` below ``folder`` and return their index.

    Of rows with equal payloads of 1000 bytes or more, the one with the largest id
    is stored in full; the others are revisits that refer to it (rows that
    repeat this id too are all stored in full, as are payloads whose rows all
    lack an id). Null payloads are empty ones, a null URL is left out, and
    characters that a header cannot hold are percent-encoded in URLs. Other
    columns are not archived. Every attempt of a task writes files of its own
    and the index names only those of the attempt that counted, so files that a
    lost executor left are never read.
    """
    rows = with_first_copies(pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
        F.col(payload_col).alias("payload")), "id", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        when = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        system, root = open_folder(folder)
        name, out, at = "", None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                member, digest = record(row["id"], row["url"], (row["payload"] or "").encode(),
                                        row["refers_to"], when)
                out.write(member)
                index.append((name, at, len(member), row["url"], digest))
                at += len(member)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*index)], schema=kinds)
        if out is not None:
            out.close()

    kinds = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                       ("url", pa.string()), ("digest", pa.string())])
    system, root = open_folder(folder)
    system.create_dir(root)
    return work_table(rows.select("id", "url", "payload", "refers_to").mapInArrow(write, INDEX),
                      "archive-index")


def joined_ranges(rows: list[dict]) -> Iterator[tuple[str, int, int, list[dict]]]:
    """File, start, end and index rows of each range to read, for rows sorted by file and offset."""
    group: list[dict] = []
    for row in rows:
        if group and (row["file"] != group[0]["file"]
                      or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP_BYTES
                      or row["offset"] + row["length"] > group[0]["offset"] + RANGE_BYTES):
            yield group[0]["file"], group[0]["offset"], group[-1]["offset"] + group[-1]["length"], group
            group = []
        group.append(row)
    if group:
        yield group[0]["file"], group[0]["offset"], group[-1]["offset"] + group[-1]["length"], group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of ``index`` name, with their payloads (null for revisits).

    Filter the index first, by URL or digest, to read only those records.
    ``payload_length`` and ``digest`` are those of the full payload for
    revisits too. Rows that repeat in the index give repeated records.
    """
    sorted_index = index.select("file", "offset", "length").repartitionByRange(
        "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for file, start, end, rows in joined_ranges(batch.to_pylist()):
                with system.open_input_file(f"{root}/{file}") as archive:
                    data = archive.read_at(end - start, start)
                records = [parsed(data[r["offset"] - start:r["offset"] - start + r["length"]]) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*records)], schema=kinds)

    kinds = pa.schema([("id", pa.int64()), ("url", pa.string()), ("type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_length", pa.int64()), ("digest", pa.string()),
                       ("payload", pa.binary())])
    return sorted_index.mapInArrow(read, RECORD)


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, read all records back and describe their payloads."""
    archives = new_work_dir(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), archives)
    payload = F.col("payload")
    return read_records(index, archives).select(
        F.col("id").alias("page_id"),
        F.coalesce(F.length(payload).cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1(payload), "digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to")
